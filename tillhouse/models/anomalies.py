"""Unsupervised anomaly scoring of payments against each customer's history.

Scoring is leave-one-out: a payment is compared only with the customer's other payments. Each feature yields a surprise
score, the log-likelihood ratio of the customer's most typical value to the observed one, so the scores are additive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    nullif,
    var_pop,
    when,
)

from tillhouse.functions.text import lower_label, null_if_empty
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.shop import open_shop
from tillhouse.session import scratch_table
from tillhouse.sources.entities import PAYMENTS

HOURS_PER_TIME_BUCKET = 6

# Pseudo-count that shrinks a customer's amount statistics toward the global ones, to avoid overfitting short histories.
GLOBAL_PRIOR_WEIGHT = 3

# Variance floor, so that amounts within about 10% of each other are never anomalous, even if the shop has one price.
MIN_LOG_VARIANCE = 0.01

CATEGORICAL_FEATURES = ("time", "device", "address")
ANOMALY_FEATURES = ("amount", *CATEGORICAL_FEATURES)


def score_anomalies(payments: DataFrame) -> DataFrame:
    """Return each cleaned payment's per-feature surprise scores, their sum ``anomaly_score``, and the ``main_reason``.

    Missing values score zero. A payment without a customer is compared only with the global amount distribution.
    """
    features = scratch_table(
        payments.select(
            "payment_id",
            "customer_id",
            nullif("customer_id", lit(0)).alias("payer"),
            log1p("order_amount").alias("amount"),
            floor(hour("payment_timestamp") / HOURS_PER_TIME_BUCKET)
            .cast("string")
            .alias("time"),
            null_if_empty(lower_label("payment_metadata.device_type")).alias("device"),
            null_if_empty("payment_metadata.ip_address").alias("address"),
        )
    )
    scores = {
        feature: F.round(coalesce(feature, lit(0.0)), 6) for feature in ANOMALY_FEATURES
    }
    max_score = greatest(*scores.values())
    main_reason = coalesce(
        *[
            when((score > 0) & (score == max_score), name)
            for name, score in scores.items()
        ]
    )
    return (
        _score_amount_anomalies(features)
        .join(_score_categorical_anomalies(features), "payment_id", "left")
        .select(
            "payment_id",
            "customer_id",
            *[score.alias(f"{name}_surprise") for name, score in scores.items()],
            F.round(sum(scores.values()), 6).alias("anomaly_score"),
            main_reason.alias("main_reason"),
        )
    )


def payment_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each current payment against its customer's history of amount, time of day, device and IP address."""
    return score_anomalies(open_shop(spark, location).latest(PAYMENTS))


def _score_amount_anomalies(features: DataFrame) -> DataFrame:
    """Score each payment as half the squared z-score of its log amount, using leave-one-out statistics."""
    global_mean, global_variance = features.agg(
        avg("amount"), var_pop("amount")
    ).first()
    centered = col("amount") - (global_mean or 0.0)
    payer_stats = features.groupBy("payer").agg(
        count(centered).alias("count"),
        F.sum(centered).alias("sum"),
        F.sum(centered * centered).alias("squares"),
    )

    def leave_one_out(total_col: str, contribution: Column | int) -> Column:
        return coalesce(col(total_col) - contribution, lit(0))

    weight = leave_one_out("count", 1) + GLOBAL_PRIOR_WEIGHT
    mean = leave_one_out("sum", centered) / weight
    variance = (
        leave_one_out("squares", centered * centered)
        + GLOBAL_PRIOR_WEIGHT * (global_variance or 0.0)
    ) / weight - mean * mean
    score = F.pow(centered - mean, 2) / (2 * greatest(variance, lit(MIN_LOG_VARIANCE)))
    return join_lookup(features, payer_stats, ["payer"]).select(
        "payment_id", "customer_id", score.alias("amount")
    )


def _score_categorical_anomalies(features: DataFrame) -> DataFrame:
    """Score each value as log(customer's mode count / value count). The payment itself acts as the smoothing count."""
    group_keys = ["payer", "habit"]
    unpivoted = features.unpivot(
        ["payment_id", "payer"], list(CATEGORICAL_FEATURES), "habit", "value"
    ).dropna()
    value_counts = unpivoted.groupBy(*group_keys, "value").count()
    mode_counts = value_counts.groupBy(*group_keys).agg(
        F.max("count").alias("favourite")
    )
    scores = join_lookup(value_counts, mode_counts, group_keys, "inner").select(
        *group_keys, "value", log(col("favourite") / col("count")).alias("surprise")
    )
    return (
        join_lookup(unpivoted, scores, [*group_keys, "value"], "inner")
        .groupBy("payment_id")
        .agg(
            *[
                F.max(when(col("habit") == name, col("surprise"))).alias(name)
                for name in CATEGORICAL_FEATURES
            ]
        )
    )
