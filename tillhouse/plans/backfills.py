"""Named queries that backfill a scratch warehouse from a raw zone in two loads and return the stored rows.

Load 1 reads the uploads that landed before a cutoff and load 2 reads all of them, simulating two nightly runs.
The results show how incremental loading affects keys, validity periods and late-arriving records.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.defaults import HALF_YEAR_START, REPORTING_DATE
from tillhouse.operators.records import union_all
from tillhouse.plans.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    FACT_PAYMENTS,
    STAR_TABLES,
    Fact,
)
from tillhouse.plans.warehouse import Warehouse, WarehouseTable
from tillhouse.session import create_scratch_dir
from tillhouse.sources.entities import ENTITIES
from tillhouse.sources.raw import Landed, RawZone

logger = logging.getLogger(__name__)


class SimulatedFailure(Exception):
    """Raised to abort a run deliberately when testing recovery."""


def backfill(
    spark: SparkSession, raw_dir: str, cutoff: date, *tables: WarehouseTable
) -> Warehouse:
    """Create a scratch warehouse and load the given tables twice: up to ``cutoff``, then from all raw rows."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    warehouse.load(
        RawZone(spark, raw_dir, Landed(before=cutoff)),
        REPORTING_DATE,
        tables,
        load_no=1,
    )
    warehouse.load(RawZone(spark, raw_dir), REPORTING_DATE, tables, load_no=2)
    return warehouse


def clean_zone_incremental(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Return every record of the four clean tables, with its partition and the load that inserted it."""
    warehouse = backfill(spark, raw_dir, cutoff, *ENTITIES)
    return union_all(
        warehouse.read(entity)
        .select(
            lit(entity.name),
            entity.uuid,
            entity.id,
            "created_at",
            "load_no",
            *entity.partition_by,
        )
        .toDF(
            "entity",
            "record_uuid",
            "record_id",
            "created_at",
            "load_no",
            "partition_year",
            "partition_month",
        )
        for entity in ENTITIES
    )


def curate_customers_incremental(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Return the customer dimension after a second load has closed old versions and inserted new ones."""
    columns = "sk_customer customer_id customer_uuid full_address effective_from effective_to is_active load_no"
    return (
        backfill(spark, raw_dir, cutoff, DIM_CUSTOMERS)
        .read(DIM_CUSTOMERS)
        .select(columns.split())
    )


def curate_products_incremental(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Return the product dimension after a second load has closed old versions and inserted new ones."""
    columns = "sk_product product_id product_uuid price effective_from effective_to is_active load_no"
    return (
        backfill(spark, raw_dir, cutoff, DIM_PRODUCTS)
        .read(DIM_PRODUCTS)
        .select(columns.split())
    )


def curate_orders_incremental(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Return the order fact after a second load has appended the orders newer than its watermark."""
    columns = """
        order_id load_no order_uuid customer_id sk_customer order_status total_amount created_at order_year order_month
    """
    return (
        backfill(spark, raw_dir, cutoff, FACT_ORDERS)
        .read(FACT_ORDERS)
        .select(columns.split())
    )


def curate_order_items_incremental(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Return the order item fact after a second load has appended the line items newer than its watermark."""
    columns = "order_id load_no line_no product_id sk_product quantity line_total created_at order_year order_month"
    return (
        backfill(spark, raw_dir, cutoff, FACT_ORDER_ITEMS)
        .read(FACT_ORDER_ITEMS)
        .select(columns.split())
    )


def curate_payments_incremental(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Return the payment fact after a second load has appended the payments newer than its watermark."""
    columns = """
        payment_id load_no payment_uuid order_id customer_id sk_customer payment_status device_type order_amount
        chargeback_amount created_at payment_year payment_month
    """
    return (
        backfill(spark, raw_dir, cutoff, FACT_PAYMENTS)
        .read(FACT_PAYMENTS)
        .select(columns.split())
    )


def curated_final_check(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Check the star schema for invalid SCD histories, duplicate facts and orphaned facts after two loads."""
    return backfill(spark, raw_dir, cutoff, *STAR_TABLES).final_check(REPORTING_DATE)


def warehouse_restart(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Simulate a failure in a fact load during the second run, restart the run and return the control totals.

    The failure is injected after the order fact's new files are written but before they are published.
    """

    def fail_on_orders_fact(fact: Fact, new_rows: DataFrame) -> None:
        if fact is FACT_ORDERS:
            raise SimulatedFailure(fact.table_name)

    warehouse_dir = create_scratch_dir(spark, "warehouse")
    full_raw_zone = RawZone(spark, raw_dir)
    Warehouse(spark, warehouse_dir).load(
        RawZone(spark, raw_dir, Landed(before=cutoff)),
        REPORTING_DATE,
        STAR_TABLES,
        load_no=1,
    )
    try:
        Warehouse(spark, warehouse_dir).load(
            full_raw_zone,
            REPORTING_DATE,
            STAR_TABLES,
            load_no=2,
            audit=fail_on_orders_fact,
        )
    except SimulatedFailure as exc:
        logger.info("Run stopped while loading %s; starting it again", exc)
    restarted_warehouse = Warehouse(spark, warehouse_dir)
    restarted_warehouse.load(full_raw_zone, REPORTING_DATE, STAR_TABLES, load_no=2)
    return restarted_warehouse.control_totals()
