"""Repurchase model: predict which customers will order again."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, log, log1p, when

from tillhouse.defaults import HALF_YEAR_START
from tillhouse.functions.dates import days_since
from tillhouse.functions.measures import sum_or_zero
from tillhouse.models.classifier import Predictions, train_and_score
from tillhouse.plans.shop import open_shop
from tillhouse.session import checkpoint

logger = logging.getLogger(__name__)

HORIZON_DAYS = 184

# Half-life of an order's exponentially decaying weight in the momentum feature.
MOMENTUM_HALF_LIFE_DAYS = 120

# Added to a customer's tenure so that a single recent order does not imply a rate of one order per day.
TENURE_SMOOTHING_DAYS = 90

SEGMENTS = ("premium", "occasional")
FEATURES = (
    "log_orders",
    "log_recency",
    "log_tenure",
    "log_spent",
    "log_momentum",
    "missed_orders",
    *SEGMENTS,
)


def build_buyer_features(
    purchases: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``bought_again`` label for customers who ordered before ``as_of_date``."""
    age_days = days_since("order_date", as_of_date)
    is_past = age_days > 0
    customer_stats = purchases.groupBy("customer_id").agg(
        count_if(is_past).alias("past_orders"),
        bool_or(~is_past & (age_days > -horizon_days)).alias("bought_again"),
        F.min(when(is_past, age_days)).alias("recency"),
        F.max(when(is_past, age_days)).alias("tenure"),
        sum_or_zero(when(is_past, col("total_amount"))).alias("spent"),
        F.sum(when(is_past, F.pow(0.5, age_days / MOMENTUM_HALF_LIFE_DAYS))).alias(
            "momentum"
        ),
        *[
            count_if(is_past & (col("customer_segment") == segment)).alias(segment)
            for segment in SEGMENTS
        ],
    )
    order_count = col("past_orders")
    daily_rate = order_count / (col("tenure") - col("recency") + TENURE_SMOOTHING_DAYS)
    return customer_stats.filter(order_count > 0).select(
        "customer_id",
        "past_orders",
        "bought_again",
        log(order_count).alias("log_orders"),
        *[
            log1p(name).alias(f"log_{name}")
            for name in ("recency", "tenure", "spent", "momentum")
        ],
        log1p(daily_rate * col("recency")).alias("missed_orders"),
        *[(col(segment) / order_count).alias(segment) for segment in SEGMENTS],
    )


def predict_repurchases(
    purchases: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> Predictions:
    """Predict each customer's ``buy_probability`` of ordering within ``horizon_days`` from ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, so all training labels are known by the cutoff.
    """
    purchases = checkpoint(
        purchases.select(
            "customer_id", "order_date", "total_amount", "customer_segment"
        )
    )
    past_purchases = purchases.filter(col("order_date") < cutoff)
    train_df = checkpoint(
        build_buyer_features(
            past_purchases, cutoff - timedelta(horizon_days), horizon_days
        )
    )
    test_df = checkpoint(build_buyer_features(purchases, cutoff, horizon_days))
    return train_and_score(
        train_df, test_df, FEATURES, "bought_again", "buy_probability"
    )


def repurchase_model(
    spark: SparkSession, location: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Return each existing customer's repurchase probability and actual outcome for the half year from ``cutoff``."""
    predictions = predict_repurchases(open_shop(spark, location).purchases(), cutoff)
    logger.info(
        "Repurchase model: area under the ROC curve %s", predictions.area_under_roc
    )
    return predictions.rows.select(
        "customer_id", "past_orders", "bought_again", "buy_probability"
    )
