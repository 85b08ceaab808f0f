"""Streaming aggregates per payment gateway: daily settlement totals and failure rates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, window, year
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.cleaning.payments import clean_payment_rows
from tillhouse.functions.convert import flag, parse_time
from tillhouse.functions.measures import cast_money_total, safe_divide, sum_money
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.operators.merge import (
    STEP_COLUMN,
    add_to_totals,
    insert_new,
    filter_new_rows,
)
from tillhouse.operators.records import deduplicate_records
from tillhouse.session import run_concurrently, create_scratch_dir
from tillhouse.sources.entities import PAYMENTS
from tillhouse.sources.files import FileLayout
from tillhouse.sources.raw import RawZone
from tillhouse.sources.table import Table, read_table
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sink import build_foreach_batch_writer

LEDGER_FILE_LAYOUT = FileLayout(apart_by=STEP_COLUMN, key=PAYMENTS.id)

SETTLEMENT_KEYS = ("payment_date", "payment_gateway", "currency_code")
SETTLED_AMOUNTS = {
    "gross_amount": "order_amount",
    "fee_amount": "transaction_fee",
    "chargeback_amount": "chargeback_amount",
}


def settlement_stream(raw_payments: DataFrame, target: str) -> DataStreamWriter:
    """Maintain daily totals per gateway and currency, using the latest record for each payment.

    A ledger stores each counted record with the one it replaced: a newer record retracts the previous amounts and
    adds its own. Each micro-batch reads only the ledger files that cover its payment ID ranges.
    """
    group_keys = ("payment_year", *SETTLEMENT_KEYS)
    # The recency columns come first in the struct, so the max entry for a payment is its latest record.
    entry = struct(
        *PAYMENTS.recency,
        "is_successful_payment",
        *group_keys,
        *SETTLED_AMOUNTS.values(),
    ).alias("entry")

    def compute_increments(changes_df: DataFrame) -> DataFrame:
        return (
            changes_df.selectExpr("stack(2, 1, entry, -1, replaced) AS (sign, entry)")
            .select("sign", "entry.*")
            .filter("is_successful_payment AND payment_date IS NOT NULL")
            .groupBy(*group_keys)
            .agg(
                F.sum("sign").alias("payment_count"),
                *[
                    sum_money(col("sign") * col(amount)).alias(name)
                    for name, amount in SETTLED_AMOUNTS.items()
                ],
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        ledger = Table(spark, f"{target}/ledger", filing=LEDGER_FILE_LAYOUT)
        existing_df = (
            ledger.near(batch_df).select(batch_df.columns)
            if ledger.exists()
            else batch_df.limit(0)
        )
        changes_df = (
            null_safe_semi_join(
                existing_df, batch_df.select("payment_id").distinct(), ["payment_id"]
            )
            .withColumn("counted", col("entry"))
            .unionByName(batch_df, allowMissingColumns=True)
            .groupBy("payment_id")
            .agg(F.max("entry").alias("entry"), F.max("counted").alias("replaced"))
            .filter("entry IS DISTINCT FROM replaced")
        )
        add_to_totals(
            Table(spark, f"{target}/totals", ["payment_year"]),
            ledger,
            changes_df,
            compute_increments,
            group_keys,
        )

    return build_foreach_batch_writer(
        clean_payment_rows(raw_payments).select("payment_id", entry),
        target,
        process_batch,
    )


def read_settlements(spark: SparkSession, target: str) -> DataFrame:
    """Read the :func:`settlement_stream` totals that have at least one payment, and add the payout amount."""
    payout = col("gross_amount") - col("fee_amount") - col("chargeback_amount")
    return (
        read_table(spark, f"{target}/totals")
        .filter("payment_count > 0")
        .select(
            *SETTLEMENT_KEYS,
            "payment_count",
            *SETTLED_AMOUNTS,
            cast_money_total(payout).alias("payout_amount"),
        )
    )


def failure_rate_stream(
    raw_payments: DataFrame,
    target: str,
    period: str = "24 hours",
    slide: str = "6 hours",
    lateness: str = "72 hours",
) -> DataStreamWriter:
    """Count events and failures per gateway in sliding windows over ``created_at``.

    Records that land more than ``lateness`` after creation go to ``<target>/too_late`` instead. Lateness is based on
    each record's own timestamps rather than a watermark, which a single record with clock skew could advance past
    valid records. A ledger tracks which records have already been counted.
    """
    is_on_time = flag(
        col("landed_at").cast("timestamp")
        <= parse_time("created_at") + expr(f"INTERVAL {lateness}")
    )
    group_keys = ("period_year", "period_start", "payment_gateway")

    def compute_increments(events_df: DataFrame) -> DataFrame:
        return (
            events_df.groupBy(
                window("created_at", period, slide)["start"].alias("period_start"),
                "payment_gateway",
            )
            .agg(
                count("*").alias("event_count"),
                count_if("is_failed_payment").alias("failed_count"),
            )
            .withColumn("period_year", year("period_start"))
        )

    def update_counts(raw_df: DataFrame) -> None:
        spark = raw_df.sparkSession
        ledger = Table(spark, f"{target}/ledger", filing=LEDGER_FILE_LAYOUT)
        ledger_columns = (
            PAYMENTS.id,
            PAYMENTS.uuid,
            "created_at",
            "payment_gateway",
            "is_failed_payment",
        )
        events_df = filter_new_rows(
            ledger,
            clean_payment_rows(deduplicate_records(raw_df, PAYMENTS.uuid)).select(
                *ledger_columns
            ),
            [PAYMENTS.uuid],
        )
        add_to_totals(
            Table(spark, f"{target}/totals", ["period_year"]),
            ledger,
            events_df,
            compute_increments,
            group_keys,
        )

    def write_late_records(raw_df: DataFrame) -> None:
        late_table = Table(
            raw_df.sparkSession,
            f"{target}/too_late",
            filing=FileLayout(key=PAYMENTS.id),
        )
        insert_new(
            late_table, deduplicate_records(raw_df, PAYMENTS.uuid), [PAYMENTS.uuid]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        jobs = [
            partial(update_counts, batch_df.filter(is_on_time)),
            partial(write_late_records, batch_df.filter(~is_on_time)),
        ]
        run_concurrently(batch_df.sparkSession, jobs)

    return build_foreach_batch_writer(raw_payments, target, process_batch)


def read_failure_rates(spark: SparkSession, target: str) -> DataFrame:
    """Read the :func:`failure_rate_stream` counts and add the failure rate, for both open and closed windows."""
    failure_rate = safe_divide("failed_count", "event_count").alias("failure_rate")
    totals_df = read_table(spark, f"{target}/totals")
    return totals_df.select(
        "period_start", "payment_gateway", "event_count", "failed_count", failure_rate
    )


def stream_gateway_settlement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay all payments and return daily settlement totals per gateway and currency."""
    target = create_scratch_dir(spark, "settlement")
    fields = (
        "payment_id",
        *PAYMENTS.recency,
        "payment_status",
        *SETTLEMENT_KEYS,
        *SETTLED_AMOUNTS.values(),
    )
    replay(
        RawZone(spark, raw_dir),
        [PAYMENTS],
        partial(settlement_stream, target=target),
        fields,
    )
    return read_settlements(spark, target)


def stream_gateway_failure_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay all payments and return each gateway's failure rate over sliding 24-hour windows."""
    target = create_scratch_dir(spark, "failure_rates")
    replay(
        RawZone(spark, raw_dir), [PAYMENTS], partial(failure_rate_stream, target=target)
    )
    return read_failure_rates(spark, target)
