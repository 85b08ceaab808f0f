"""Change-tracking tables outside the star schema: two SCD Type 2 histories and a current-state table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from tillhouse.defaults import HALF_YEAR_START, REPORTING_DATE
from tillhouse.operators.history import HistoryLayout
from tillhouse.operators.merge import upsert
from tillhouse.plans.curation import load_history, open_history_table
from tillhouse.plans.shop import RawShop
from tillhouse.session import create_scratch_dir
from tillhouse.sources.entities import ORDERS, PRODUCTS, Entity
from tillhouse.sources.files import FileLayout
from tillhouse.sources.raw import UNBOUNDED_WINDOW, Landed, RawZone
from tillhouse.sources.table import Table

PRODUCT_HISTORY_SPEC = HistoryLayout(
    id_column="product_id",
    time_column="last_updated",
    tie_breakers=("created_at",),
    record_key="product_uuid",
    keyed=False,
    valid_from="valid_from",
    valid_to="valid_to",
    active_flag="is_current",
)

ORDER_HISTORY_SPEC = HistoryLayout(
    id_column="order_id",
    time_column="order_date",
    tie_breakers=("created_at",),
    record_key="order_uuid",
    active_flag="is_latest",
)


def upsert_current_state(
    records_df: DataFrame, entity: Entity, table: Table, load_no: int
) -> None:
    """Upsert one row per id: insert new ids, and overwrite the entire stored record when a newer one arrives.

    No watermark is applied, so late-arriving records are always considered. ``first_load`` is the load that
    inserted the id and ``last_load`` is the load that wrote its current record.
    """
    incoming_df = records_df.withColumns(
        {"first_load": lit(load_no), "last_load": lit(load_no)}
    )
    record_struct = struct(
        *[name for name in incoming_df.columns if name not in (entity.id, "first_load")]
    )
    # Break ties in favour of the earlier load, so that rerunning a load is idempotent.
    latest_record = max_by(record_struct, struct(*entity.recency, -col("last_load")))

    def keep_latest(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(entity.id).agg(
            latest_record.alias("latest"), F.min("first_load").alias("first_load")
        )
        return latest_df.select(entity.id, "latest.*", "first_load")

    upsert(table, incoming_df, [entity.id], keep_latest)


def product_history_custom_columns(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Build a product history by update time, without surrogate keys, loading up to ``cutoff`` and then in full."""
    table = open_history_table(
        spark,
        create_scratch_dir(spark, "product_updates"),
        PRODUCTS.partition_by,
        PRODUCT_HISTORY_SPEC,
    )
    for load_no, landing_window in enumerate(
        [Landed(before=cutoff), UNBOUNDED_WINDOW], start=1
    ):
        load_history(
            _open_raw_shop(spark, raw_dir, landing_window).records(PRODUCTS),
            table,
            PRODUCT_HISTORY_SPEC,
            load_no,
        )
    return table.read().select(
        "product_uuid",
        "product_id",
        "category",
        "price",
        *PRODUCT_HISTORY_SPEC.period,
        "load_no",
    )


def order_version_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of all order versions by order date, with surrogate key ``sk_order_id``."""
    table = open_history_table(
        spark,
        create_scratch_dir(spark, "order_states"),
        ORDERS.partition_by,
        ORDER_HISTORY_SPEC,
    )
    load_history(
        _open_raw_shop(spark, raw_dir, UNBOUNDED_WINDOW).records(ORDERS),
        table,
        ORDER_HISTORY_SPEC,
    )
    output_columns = ("order_id", "order_uuid", "order_status", "total_amount")
    return table.read().select(
        ORDER_HISTORY_SPEC.key,
        *output_columns,
        *ORDER_HISTORY_SPEC.period,
        *ORDERS.partition_by,
    )


def upsert_current_orders(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Return each order's current state after upserting the uploads before ``cutoff`` and then the rest."""
    table = Table(
        spark,
        create_scratch_dir(spark, "current_orders"),
        ORDERS.partition_by,
        FileLayout(key=ORDERS.id),
    )
    for load_no, landing_window in enumerate(
        [Landed(before=cutoff), Landed(since=cutoff)], start=1
    ):
        upsert_current_state(
            _open_raw_shop(spark, raw_dir, landing_window).rows(ORDERS),
            ORDERS,
            table,
            load_no,
        )
    output_columns = (
        "order_id",
        "order_uuid",
        "order_status",
        "payment_status",
        "total_amount",
        "created_at",
    )
    return table.read().select(
        *output_columns, *ORDERS.partition_by, "first_load", "last_load"
    )


def _open_raw_shop(
    spark: SparkSession, raw_dir: str, landing_window: Landed
) -> RawShop:
    return RawShop(RawZone(spark, raw_dir, landing_window), REPORTING_DATE)
