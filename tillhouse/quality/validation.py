"""Validation job that records rule violations in the raw data and daily violation counts per rule."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.defaults import REPORTING_DATE
from tillhouse.operators.merge import insert_new
from tillhouse.operators.records import explode_rule_violations
from tillhouse.quality.rules import build_validation_rules
from tillhouse.session import checkpoint, run_concurrently, create_scratch_dir
from tillhouse.sources.entities import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, Entity
from tillhouse.sources.raw import RawZone
from tillhouse.sources.table import Table

logger = logging.getLogger(__name__)

EMPTY_INPUT = "empty_input"


def find_rule_violations(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per record and violated rule. Only the violations are shuffled, not the full records."""
    return (
        explode_rule_violations(raw, build_validation_rules(entity))
        .select(entity.uuid, "rule_name", entity.id)
        .distinct()
    )


def validate_entity(
    raw: DataFrame, entity: Entity, output_dir: str, today: date
) -> DataFrame:
    """Write new violations to ``<output_dir>/findings`` and daily counts per rule to ``<output_dir>/rule_counts``.

    Empty input is invalid and is counted under the rule ``empty_input``. Returns all stored violations for
    the entity.
    """
    spark = raw.sparkSession
    table = Table(spark, f"{output_dir}/findings/{entity.name}")
    findings = checkpoint(find_rule_violations(raw, entity))

    def write_rule_counts() -> None:
        violations = (
            spark.range(1).select(lit(EMPTY_INPUT).alias("rule_name"))
            if raw.isEmpty()
            else findings
        )
        counts = violations.groupBy("rule_name").agg(count("*").alias("findings"))
        write_daily_result(counts, f"{output_dir}/rule_counts/{entity.name}", today)

    run_concurrently(
        spark,
        [
            lambda: insert_new(table, findings, [entity.uuid, "rule_name"]),
            write_rule_counts,
        ],
    )
    return table.read()


def write_daily_result(result: DataFrame, path: str, today: date) -> DataFrame:
    """Overwrite the ``checked_on`` partition for ``today`` with a check's result (one row per rule) and return it."""
    table = Table(result.sparkSession, path, ["checked_on"])
    table.append(
        result.withColumn("checked_on", lit(today)),
        replacing=[f"checked_on={today.isoformat()}"],
    )
    stored = table.read().filter(col("checked_on") == today).drop("checked_on")
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", path, sorted(map(tuple, stored.collect())))
    return stored


def quality_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find customer records with a missing field, an email without '@' or an id out of range."""
    return _run_standalone_validation(spark, raw_dir, CUSTOMERS)


def quality_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find product records with a missing field, a price below one cent, negative stock or an id out of range."""
    return _run_standalone_validation(spark, raw_dir, PRODUCTS)


def quality_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find order records with a missing field, a total below one cent, no items or an id out of range."""
    return _run_standalone_validation(spark, raw_dir, ORDERS)


def quality_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find payment records with a missing field, a non-positive amount or an id out of range."""
    return _run_standalone_validation(spark, raw_dir, PAYMENTS)


def _run_standalone_validation(
    spark: SparkSession, raw_dir: str, entity: Entity
) -> DataFrame:
    raw = RawZone(spark, raw_dir).read(entity)
    return validate_entity(
        raw, entity, create_scratch_dir(spark, "quality"), REPORTING_DATE
    )
