"""Streaming monitors for order payments: late or missing payments, duplicate charges and repeated failures.

Both jobs store only minimums and distinct counts, so duplicate records and replayed batches do not affect results.
Their tables are clustered by order ID range, and each micro-batch reads only the ranges it touches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    month,
    struct,
    unix_seconds,
    when,
    year,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.audits.payments import ATTEMPT_LIMITS, with_attempt_limit
from tillhouse.cleaning.payments import clean_payment_rows
from tillhouse.functions.convert import parse_time
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.operators.merge import upsert
from tillhouse.operators.records import top_n_per_key
from tillhouse.session import checkpoint, create_scratch_dir
from tillhouse.sources.entities import ORDERS, PAYMENTS
from tillhouse.sources.files import FileLayout
from tillhouse.sources.raw import RawZone
from tillhouse.sources.table import Table, read_table
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sink import build_foreach_batch_writer

PAYMENT_DEADLINE_HOURS = 72

_MONITORED_FIELDS = ("order_id", "payment_id", "payment_status", "created_at")
_ALERT_KEYS = ["order_id", "alert_name"]
_ORDER_FILE_LAYOUT = FileLayout(key="order_id")


def match_stream(
    raw_orders: DataFrame, raw_payments: DataFrame, target: str
) -> DataStreamWriter:
    """Upsert each order's earliest placement time and successful payment into ``target``, in any arrival order."""
    placed_df = raw_orders.select(
        "order_id", parse_time("created_at").alias("placed_at")
    )
    paid_df = (
        clean_payment_rows(raw_payments)
        .filter("is_successful_payment")
        .select(
            "order_id",
            struct(col("created_at").alias("paid_at"), "payment_id").alias("payment"),
        )
    )

    def with_partition_columns(df: DataFrame) -> DataFrame:
        event_time = coalesce("placed_at", "payment.paid_at")
        return df.withColumns(
            {"seen_year": year(event_time), "seen_month": month(event_time)}
        )

    def keep_earliest(df: DataFrame) -> DataFrame:
        return with_partition_columns(
            df.groupBy("order_id").agg(
                *[F.min(name).alias(name) for name in ("placed_at", "payment")]
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders_table = Table(
            batch_df.sparkSession,
            target,
            ["seen_year", "seen_month"],
            _ORDER_FILE_LAYOUT,
        )
        upsert(orders_table, batch_df, ["order_id"], keep_earliest)

    events_df = placed_df.unionByName(paid_df, allowMissingColumns=True).filter(
        col("order_id").isNotNull()
    )
    return build_foreach_batch_writer(
        with_partition_columns(events_df), target, process_batch
    )


def read_matches(
    spark: SparkSession, target: str, within_hours: int = PAYMENT_DEADLINE_HOURS
) -> DataFrame:
    """Read the orders written by :func:`match_stream` and classify each as ``paid``, ``paid_late`` or ``unpaid``."""
    seconds = col("seconds_to_pay")
    outcome = (
        when(seconds.isNull(), "unpaid")
        .when(seconds <= within_hours * 3600, "paid")
        .otherwise("paid_late")
    )
    return (
        read_table(spark, target)
        .filter(col("placed_at").isNotNull())
        .select("order_id", "placed_at", "payment.*")
        .withColumn(
            "seconds_to_pay", unix_seconds("paid_at") - unix_seconds("placed_at")
        )
        .withColumn("outcome", outcome)
    )


def alert_stream(raw_payments: DataFrame, target: str) -> DataStreamWriter:
    """Maintain one alert in ``<target>/alerts`` for each order and attempt limit that it has ever exceeded.

    Each micro-batch appends to a log of payment status events, and only the orders in that batch are re-evaluated.
    Alerts are never retracted and keep the ID of the batch that first raised them.
    """
    events_df = with_attempt_limit(clean_payment_rows(raw_payments)).select(
        "order_id",
        col("rule_name").alias("alert_name"),
        "allowed",
        "payment_id",
        "created_at",
    )

    def merge_alerts(alerts_df: DataFrame) -> DataFrame:
        min_exprs = [
            F.min(name).alias(name) for name in ("reached_at", "raised_in_batch")
        ]
        return alerts_df.groupBy(*_ALERT_KEYS).agg(
            F.max("payment_count").alias("payment_count"), *min_exprs
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        event_log = Table(spark, f"{target}/sightings", filing=_ORDER_FILE_LAYOUT)
        event_log.append(_deduplicate_events(batch_df))
        violations_df = _find_exceeded_limits(
            null_safe_semi_join(
                event_log.near(batch_df),
                batch_df.select(*_ALERT_KEYS).distinct(),
                _ALERT_KEYS,
            )
        )
        alerts_df = checkpoint(
            violations_df.withColumn("raised_in_batch", lit(batch_id).cast("bigint"))
        )
        upsert(
            Table(spark, f"{target}/alerts", filing=_ORDER_FILE_LAYOUT),
            alerts_df,
            _ALERT_KEYS,
            merge_alerts,
        )

    return build_foreach_batch_writer(events_df, target, process_batch)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the alerts raised by :func:`alert_stream`."""
    return read_table(spark, f"{target}/alerts")


def stream_order_payment_match(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay all orders and payments as two streams and report whether each order was paid within three days."""
    target = create_scratch_dir(spark, "order_payments")
    replay(
        RawZone(spark, raw_dir),
        [ORDERS, PAYMENTS],
        partial(match_stream, target=target),
        _MONITORED_FIELDS,
    )
    return read_matches(spark, target)


def stream_payment_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay all payments and return alerts for orders with a second charge or a fourth failed payment."""
    target = create_scratch_dir(spark, "payment_alerts")
    replay(
        RawZone(spark, raw_dir),
        [PAYMENTS],
        partial(alert_stream, target=target),
        _MONITORED_FIELDS,
    )
    return read_alerts(spark, target).select(
        "order_id", "alert_name", "payment_count", "reached_at"
    )


def _deduplicate_events(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy(*_ALERT_KEYS, "allowed", "payment_id").agg(
        F.min("created_at").alias("created_at")
    )


def _find_exceeded_limits(events_df: DataFrame) -> DataFrame:
    """Return each exceeded limit with its ``payment_count`` and the time of the first payment over the limit."""
    payments_df = _deduplicate_events(events_df)
    max_rank = max(limit.allowed for limit in ATTEMPT_LIMITS.values()) + 1
    return (
        top_n_per_key(payments_df, _ALERT_KEYS, ["created_at"], max_rank, "position")
        .filter("position = allowed + 1")
        .select(*_ALERT_KEYS, col("created_at").alias("reached_at"))
        .join(
            payments_df.groupBy(*_ALERT_KEYS).agg(count("*").alias("payment_count")),
            _ALERT_KEYS,
        )
    )
