"""Chargeback risk prediction for successful payments."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour, isnull, log1p, sqrt, when

from tillhouse.models.classifier import Predictions, train_and_score
from tillhouse.plans.shop import open_shop
from tillhouse.session import checkpoint
from tillhouse.sources.entities import PAYMENTS

logger = logging.getLogger(__name__)

NIGHT_END_HOUR = 6


def predict_chargebacks(payments: DataFrame, cutoff: date) -> Predictions:
    """Train on successful payments dated before ``cutoff`` and predict the ``risk`` of those on or after it."""
    features = _build_point_in_time_features()
    examples = checkpoint(
        payments.filter("is_successful_payment AND payment_date IS NOT NULL").select(
            "payment_id",
            "payment_date",
            col("has_chargeback").alias("charged_back"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    is_train = col("payment_date") < cutoff
    return train_and_score(
        examples.filter(is_train),
        examples.filter(~is_train),
        list(features),
        "charged_back",
        "risk",
    )


def chargeback_model(
    spark: SparkSession, location: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the predicted chargeback risk and actual outcome of each successful payment on or after ``cutoff``."""
    predictions = predict_chargebacks(
        open_shop(spark, location).latest(PAYMENTS), cutoff
    )
    logger.info(
        "Chargeback model: area under the ROC curve %s", predictions.area_under_roc
    )
    return predictions.rows.select("payment_id", "charged_back", "risk")


def _build_point_in_time_features() -> dict[str, Column]:
    """Return the feature columns. Audit timestamps would leak the label, because a chargeback updates the record."""
    return {
        "method": col("payment_method"),
        "gateway": col("payment_gateway"),
        "segment": col("customer_segment"),
        "device": col("payment_metadata.device_type"),
        "at_night": hour("payment_timestamp") < NIGHT_END_HOUR,
        "log_amount": log1p("order_amount"),
        "amount_unknown": isnull("order_amount"),
        "root_fraud_score": sqrt("fraud_score"),
        "risk_level": when(isnull("fraud_score"), "unknown").otherwise(
            col("fraud_risk_level")
        ),
    }
