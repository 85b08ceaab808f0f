"""Streaming warehouse loads: cleaned orders, the customer dimension and the current-state payment fact.

Unlike the nightly loads, they do not use a high-water mark, so late-arriving records are never dropped. Instead, their
tables are clustered by ID range, and each micro-batch reads only the ranges it touches.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.cleaning import clean_rows
from tillhouse.cleaning.payments import clean_payment_rows
from tillhouse.defaults import REPORTING_DATE
from tillhouse.operators.merge import insert_new, upsert
from tillhouse.operators.records import deduplicate_records, latest_per_key
from tillhouse.plans.curation import open_history_table, place_versions
from tillhouse.plans.shop import RawShop
from tillhouse.plans.star import DIM_CUSTOMERS, Dimension, flat_payments
from tillhouse.quality.rules import violates_any_rule
from tillhouse.session import run_concurrently, create_scratch_dir
from tillhouse.sources.entities import CUSTOMERS, ORDERS, PAYMENTS, Entity
from tillhouse.sources.files import FileLayout
from tillhouse.sources.raw import RawZone, build_time_range_filter
from tillhouse.sources.table import Table, read_table
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sink import build_foreach_batch_writer


def build_clean_stream(
    raw: DataFrame, entity: Entity, target: str, today: date
) -> DataStreamWriter:
    """Deduplicate and clean records into ``<target>/clean``, routing rule violations to ``<target>/quarantine``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        time_range_filter = build_time_range_filter(batch_df)

        def clean_and_insert(df: DataFrame, table: Table) -> None:
            insert_new(
                table,
                clean_rows(deduplicate_records(df, entity.uuid), entity, today),
                [entity.uuid],
                time_range_filter,
            )

        clean_table = Table(
            spark, f"{target}/clean", entity.partition_by, FileLayout(key=entity.id)
        )
        quarantine_table = Table(
            spark, f"{target}/quarantine", filing=FileLayout(key=entity.id)
        )
        valid_df = batch_df.filter("NOT quarantined")
        invalid_df = batch_df.filter("quarantined")
        run_concurrently(
            spark,
            [
                partial(clean_and_insert, valid_df, clean_table),
                partial(clean_and_insert, invalid_df, quarantine_table),
            ],
        )

    return build_foreach_batch_writer(
        raw.withColumn("quarantined", violates_any_rule(entity)), target, merge_batch
    )


def read_cleaned(spark: SparkSession, target: str) -> DataFrame:
    """Return all records written by :func:`build_clean_stream`, including quarantined ones."""
    return read_table(spark, f"{target}/clean").unionByName(
        read_table(spark, f"{target}/quarantine")
    )


def dimension_stream(
    raw: DataFrame, dimension: Dimension, target: str, today: date
) -> DataStreamWriter:
    """Maintain the SCD Type 2 dimension at ``target``, inserting late-arriving versions in chronological order."""
    entity = dimension.entity
    layout = dimension.layout

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = clean_rows(
            deduplicate_records(batch_df, entity.uuid), entity, today
        )
        place_versions(
            cleaned_df,
            open_history_table(
                batch_df.sparkSession, target, entity.partition_by, layout
            ),
            layout,
        )

    return build_foreach_batch_writer(raw, target, merge_batch)


def build_payment_fact_stream(
    raw_payments: DataFrame, customer_versions: DataFrame, target: str
) -> DataStreamWriter:
    """Upsert each payment's latest record into ``target`` with its point-in-time customer key (null if unmatched)."""
    customer_keys = DIM_CUSTOMERS.in_force(customer_versions)
    keep_latest = partial(latest_per_key, keys=[PAYMENTS.id], recency=PAYMENTS.recency)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = customer_keys.join(
            flat_payments(clean_payment_rows(batch_df)), "created_at", "left"
        )
        fact_table = Table(
            batch_df.sparkSession,
            target,
            PAYMENTS.partition_by,
            FileLayout(key=PAYMENTS.id),
        )
        upsert(fact_table, updates_df, [PAYMENTS.id], keep_latest)

    return build_foreach_batch_writer(raw_payments, target, merge_batch)


def stream_clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay all orders through the cleaning stream and return both clean and quarantined records."""
    target = create_scratch_dir(spark, "clean_orders")
    replay(
        RawZone(spark, raw_dir),
        [ORDERS],
        lambda orders: build_clean_stream(orders, ORDERS, target, REPORTING_DATE),
    )
    columns = "order_uuid order_id customer_id order_date order_status total_amount item_count created_at quarantined"
    return read_cleaned(spark, target).select(columns.split())


def stream_customer_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay all customer records through the dimension stream and return the customer dimension."""
    target = create_scratch_dir(spark, "customer_dimension")
    build_stream = partial(
        dimension_stream, dimension=DIM_CUSTOMERS, target=target, today=REPORTING_DATE
    )
    replay(RawZone(spark, raw_dir), [CUSTOMERS], build_stream)
    columns = ("customer_uuid", "customer_id", "sk_customer", "full_address")
    return read_table(spark, target).select(*columns, *DIM_CUSTOMERS.layout.period)


def stream_payment_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replay all payments against the complete customer dimension and return the current-state payment fact."""
    raw = RawZone(spark, raw_dir)
    target = create_scratch_dir(spark, "payment_fact")
    customer_versions = RawShop(raw, REPORTING_DATE).versions(DIM_CUSTOMERS)
    replay(
        raw,
        [PAYMENTS],
        lambda payments: build_payment_fact_stream(payments, customer_versions, target),
    )
    columns = """
        payment_id payment_uuid customer_id sk_customer payment_status device_type order_amount chargeback_amount
        created_at
    """
    return read_table(spark, target).select(columns.split())
