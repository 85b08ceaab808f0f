"""Raw zone audits: duplicates and merge key conflicts, late-arriving records, and the next available ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_add,
    unix_seconds,
)

from tillhouse.functions.convert import parse_time
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.ordered import with_preceding_aggregate
from tillhouse.operators.records import union_all
from tillhouse.session import scratch_table
from tillhouse.sources.entities import ENTITIES, Entity
from tillhouse.sources.raw import RawZone


def count_duplicates(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return one row with the counts of raw rows, distinct records, ids, merge keys and conflicting merge keys.

    Each level is aggregated from the previous one, so all rows of an id or duplicate group are never collected at once.
    """
    per_record = raw.groupBy(entity.id, "created_at", entity.uuid).agg(
        count("*").alias("rows")
    )
    per_key = per_record.groupBy(entity.id, "created_at").agg(
        F.sum("rows").alias("rows"), count("*").alias("records")
    )
    per_id = per_key.groupBy(entity.id).agg(
        F.sum("rows").alias("rows"),
        F.sum("records").alias("records"),
        count("*").alias("keys"),
        count_if(col("records") > 1).alias("clashes"),
    )
    return per_id.agg(
        sum_or_zero("rows").alias("raw_rows"),
        sum_or_zero("records").alias("distinct_rows"),
        count("*").alias("distinct_ids"),
        sum_or_zero("keys").alias("distinct_keys"),
        sum_or_zero("clashes").alias("clashing_keys"),
        coalesce(F.max("records"), lit(0)).alias("max_versions"),
    )


def next_free_id(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return one row with the maximum id in use and the next id to assign, which is at least 1."""
    max_id = F.max(entity.id)
    return raw.agg(
        max_id.alias("max_id"),
        try_add(greatest(max_id, lit(0)), lit(1)).alias("next_id"),
    )


def find_late_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the records whose ``created_at`` was at or below their entity's high-water mark when they landed.

    ``arrivals`` has the columns ``entity, record_uuid, record_id, created_at, landed_at`` and may contain duplicates.
    The running high-water mark is computed per landed batch, not per record.
    """
    batch_keys = ["entity", "landed_at"]
    batches = arrivals.groupBy(*batch_keys).agg(F.max("created_at").alias("newest"))
    high_water_marks = with_preceding_aggregate(
        batches, ["entity"], ["landed_at"], F.max, "newest", "high_mark"
    )
    return (
        arrivals.join(scratch_table(high_water_marks.drop("newest")), batch_keys)
        .filter(col("created_at") <= col("high_mark"))
        .select("entity", "record_uuid", "record_id", "created_at", "high_mark")
        .distinct()
        .withColumn(
            "seconds_behind", unix_seconds("high_mark") - unix_seconds("created_at")
        )
    )


def duplicate_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count duplicates, versions and conflicts on the merge key (id and ``created_at``) in each raw table."""
    return _audit_all_entities(spark, raw_dir, count_duplicates)


def next_free_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the next available id for a new upload of each entity."""
    return _audit_all_entities(spark, raw_dir, next_free_id)


def late_arrival_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the records that an incremental load by high-water mark would miss if run after every upload."""
    return find_late_arrivals(_audit_all_entities(spark, raw_dir, _select_arrivals))


def _select_arrivals(raw: DataFrame, entity: Entity) -> DataFrame:
    arrivals = raw.select(entity.uuid, entity.id, parse_time("created_at"), "landed_at")
    return arrivals.toDF("record_uuid", "record_id", "created_at", "landed_at")


def _audit_all_entities(
    spark: SparkSession, raw_dir: str, audit: Callable[[DataFrame, Entity], DataFrame]
) -> DataFrame:
    raw_zone = RawZone(spark, raw_dir)
    return union_all(
        audit(raw_zone.read(entity), entity).select(
            lit(entity.name).alias("entity"), "*"
        )
        for entity in ENTITIES
    )
