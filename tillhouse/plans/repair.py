"""Repair jobs for late-arriving data skipped by the high-water mark: dimension versions, stale surrogate keys and facts.

Every step is idempotent, so an interrupted repair can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.defaults import HALF_YEAR_START, REPORTING_DATE
from tillhouse.operators.merge import update
from tillhouse.operators.records import union_all
from tillhouse.plans.backfills import backfill
from tillhouse.plans.clean_zone import build_clean_rows, build_dedup_index, with_load_no
from tillhouse.plans.curation import FactReport, load_fact, place_versions
from tillhouse.plans.star import (
    DIM_CUSTOMERS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    FACTS,
    STAR_TABLES,
    Dimension,
    Fact,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently, scratch_table
from tillhouse.sources.raw import RawZone, read_raw_with_locator


def add_late_versions(
    warehouse: Warehouse, dimension: Dimension, raw_zone: RawZone, today: date
) -> None:
    """Insert raw records missing from the dimension and adjust the validity periods of adjacent versions."""
    entity = dimension.entity
    table = warehouse.open(dimension)
    raw_df = read_raw_with_locator(
        raw_zone.spark, entity, raw_zone.path(entity), raw_zone.landed
    )
    clean_df = build_clean_rows(
        build_dedup_index(raw_df, entity), raw_df, entity, today
    )
    place_versions(with_load_no(clean_df, table, None), table, dimension.layout)


def rekey_fact(warehouse: Warehouse, fact: Fact) -> DataFrame:
    """Update each fact row's surrogate key to the dimension version valid at its ``created_at``.

    No rows are inserted or deleted. Returns the merge keys of the updated rows, with ``old_key`` and ``new_key``.
    """
    surrogate_key = fact.dimension.key
    table = warehouse.open(fact)
    changed_df = scratch_table(
        fact.dimension.in_force(warehouse.read(fact.dimension))
        .join(table.read().withColumnRenamed(surrogate_key, "old_key"), "created_at")
        .filter(~col(surrogate_key).eqNullSafe(col("old_key")))
        .select(*fact.merge_keys, "old_key", col(surrogate_key).alias("new_key"))
        .distinct()
    )
    update(
        table,
        changed_df.select(*fact.merge_keys, col("new_key").alias(surrogate_key)),
        fact.merge_keys,
    )
    return changed_df


def add_late_facts(
    warehouse: Warehouse, fact: Fact, load_no: int | None = None
) -> FactReport:
    """Append the latest clean records missing from the fact because they, or their dimension version, arrived late."""
    paths = (
        warehouse.path(fact.entity),
        warehouse.path(fact.dimension),
        warehouse.path(fact),
    )
    return load_fact(warehouse.spark, fact, *paths, load_no, ignore_mark=True)


def recover_late_facts(
    warehouse: Warehouse, load_no: int | None = None
) -> dict[str, FactReport]:
    """Run :func:`add_late_facts` for all three facts without changing the dimensions. Returns a report per table."""
    reports = run_concurrently(
        warehouse.spark,
        [partial(add_late_facts, warehouse, fact, load_no) for fact in FACTS],
    )
    return {fact.table_name: report for fact, report in zip(FACTS, reports)}


def repair_warehouse(
    warehouse: Warehouse, raw_zone: RawZone, today: date, facts: Sequence[Fact] = FACTS
) -> None:
    """Add late-arriving versions to the given facts' dimensions, then rekey the facts and append their late rows."""
    for dimension in dict.fromkeys(fact.dimension for fact in facts):
        add_late_versions(warehouse, dimension, raw_zone, today)
    for fact in facts:
        rekey_fact(warehouse, fact)
        add_late_facts(warehouse, fact)


def late_fact_recovery(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Return the rows of all three facts after a two-load backfill followed by recovery of late-arriving records."""
    warehouse = backfill(spark, raw_dir, cutoff, *STAR_TABLES)
    recovery_load_no = 3
    recover_late_facts(warehouse, recovery_load_no)
    columns = "table_name record_id created_at line_no surrogate_key amount partition_year partition_month recovered"
    return union_all(
        warehouse.read(fact)
        .select(
            lit(fact.table_name),
            fact.entity.id,
            "created_at",
            "line_no" if fact is FACT_ORDER_ITEMS else lit(0),
            fact.dimension.key,
            fact.amount,
            *fact.entity.partition_by,
            col("load_no") == recovery_load_no,
        )
        .toDF(*columns.split())
        for fact in FACTS
    )


def late_version_repair(
    spark: SparkSession, raw_dir: str, cutoff: date = HALF_YEAR_START
) -> DataFrame:
    """Return each order fact row's customer surrogate key before and after repairing a two-load backfill."""
    warehouse = backfill(spark, raw_dir, cutoff, FACT_ORDERS)
    add_late_versions(warehouse, DIM_CUSTOMERS, RawZone(spark, raw_dir), REPORTING_DATE)
    changed_df = rekey_fact(warehouse, FACT_ORDERS)
    return (
        warehouse.read(FACT_ORDERS)
        .join(changed_df, list(FACT_ORDERS.merge_keys), "left")
        .join(
            warehouse.read(DIM_CUSTOMERS).select("sk_customer", "customer_uuid"),
            "sk_customer",
        )
        .select(
            "order_uuid",
            "order_id",
            "customer_id",
            coalesce("old_key", "sk_customer").alias("old_sk_customer"),
            "sk_customer",
            "customer_uuid",
            col("new_key").isNotNull().alias("rekeyed"),
        )
    )
