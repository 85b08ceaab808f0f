"""Cleaning job that loads raw records into an append-only clean table, retaining every version."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from tillhouse.cleaning import clean_rows
from tillhouse.operators.joins import null_safe_anti_join
from tillhouse.operators.records import deduplicate_records, latest_per_key
from tillhouse.sources.entities import CUSTOMERS, Entity
from tillhouse.sources.places import (
    ROW_LOCATOR_COLUMNS,
    RowSelection,
    select_one_per_key,
)
from tillhouse.sources.raw import (
    UNBOUNDED_WINDOW,
    Landed,
    read_raw_with_locator,
    build_time_range_filter,
)
from tillhouse.sources.storage import require_distinct_paths
from tillhouse.sources.table import Table

logger = logging.getLogger(__name__)


def load_clean_table(
    spark: SparkSession,
    entity: Entity,
    source: str,
    target: str,
    today: date,
    landed: Landed = UNBOUNDED_WINDOW,
    load_no: int | None = None,
) -> int:
    """Clean the raw table or JSON folder ``source`` into ``target`` and return the number of records inserted.

    A record of any age is inserted if its id and ``created_at`` pair is not in the table yet. Existing records are
    filtered out before cleaning; ``landed`` avoids reading old uploads at all. Unless the batch is small, the new
    records are cleaned and written by the tasks that read them, without a shuffle.
    """
    require_distinct_paths(spark, source=source, target=target)
    table = Table(spark, target, entity.partition_by)
    raw_df = new_df = read_raw_with_locator(spark, entity, source, landed)
    if table.exists():
        existing_df = (
            table.read().filter(build_time_range_filter(raw_df))
            if landed.since
            else table.read()
        )
        existing_keys_df = existing_df.select(
            entity.id, col("created_at").cast("string")
        )
        new_df = RowSelection(
            null_safe_anti_join(raw_df, existing_keys_df, [entity.id, "created_at"])
        ).keep(raw_df)
    dedup_index = build_dedup_index(new_df, entity)
    clean_df = with_load_no(
        build_clean_rows(dedup_index, raw_df, entity, today), table, load_no
    )
    with table.loading(clean_df, gather=dedup_index.are_few) as staged_df:
        inserted_count = staged_df.count()
    logger.info("clean_%s: %d records inserted", entity.name, inserted_count)
    return inserted_count


def build_dedup_index(raw_df: DataFrame, entity: Entity) -> RowSelection:
    """Select one row per record UUID from ``raw_df``, which must have row locator columns."""
    return select_one_per_key(
        raw_df, entity.uuid, lambda df: deduplicate_records(df, entity.uuid)
    )


def build_clean_rows(
    new_selection: RowSelection, raw_df: DataFrame, entity: Entity, today: date
) -> DataFrame:
    """Clean the rows in ``new_selection`` and return them with all columns of the clean table.

    ``raw_df`` holds all raw rows read by this run, with row locators. A customer record is flagged ``is_current`` if
    it is that customer's latest in ``raw_df``. Later runs do not update this flag; only the dimension's
    ``is_active`` is kept up to date.
    """
    clean_df = clean_rows(new_selection.keep(raw_df), entity, today)
    if entity is not CUSTOMERS:
        return clean_df.drop(*ROW_LOCATOR_COLUMNS)
    # If the latest record has duplicates, break the tie so that the inserted row gets the flag.
    latest_df = latest_per_key(
        new_selection.flag(raw_df, "_is_new"), [entity.id], [*entity.recency, "_is_new"]
    )
    return (
        RowSelection(latest_df.filter(col(entity.uuid).isNotNull()))
        .flag(clean_df, "is_current")
        .withColumns(
            {
                "effective_from": col("created_at"),
                "ingestion_timestamp": current_timestamp(),
            }
        )
        .drop(*ROW_LOCATOR_COLUMNS)
    )


def with_load_no(df: DataFrame, table: Table, load_no: int | None) -> DataFrame:
    """Add a ``load_no`` column with the given number, defaulting to the table's maximum plus one."""
    if load_no is None:
        load_no = (table.greatest("load_no")["load_no"] or 0) + 1
    return df.withColumn("load_no", lit(load_no))
