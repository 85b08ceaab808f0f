"""Curation jobs that incrementally load clean tables into dimensions and facts using a high watermark.

Each load processes the records newer than the latest one in its target. The watermark is derived only from the
stored rows, so an incomplete load cannot advance it. Late-arriving records that fall behind the watermark are
skipped: ``late_arrival_audit`` lists them and ``tillhouse.plans.repair`` backfills them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillhouse.operators.history import (
    HistoryLayout,
    build_history,
    extend_history,
    filter_versionable_records,
)
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.operators.merge import insert_new, filter_new_rows, update
from tillhouse.operators.ordered import join_in_order, with_global_row_number
from tillhouse.operators.records import latest_per_key
from tillhouse.plans.star import Dimension, Fact
from tillhouse.session import checkpoint, run_concurrently, scratch_table
from tillhouse.sources.entities import Entity
from tillhouse.sources.files import FileLayout
from tillhouse.sources.places import (
    ROW_LOCATOR_COLUMNS,
    RowSelection,
    select_one_per_key,
    with_row_locator,
)
from tillhouse.sources.storage import HadoopPath, require_distinct_paths
from tillhouse.sources.table import Table, read_table

logger = logging.getLogger(__name__)

# Sidecar paths, hidden from readers: a metadata file under a history table and two small tables under a fact table.
_MAX_KEY_METADATA = "_greatest_key"
_STATUS_COUNTS_PATH = "_rows_per_status/table"
_TOMBSTONES_PATH = "_withdrawals/table"


@dataclass(frozen=True)
class DimensionReport:
    """Row counts of a dimension after a load. ``active_percent`` is None if the dimension is empty."""

    total_rows: int
    active_rows: int
    active_percent: float | None


@dataclass(frozen=True)
class FactReport:
    """Counts of the rows a fact load inserted and of those it dropped for having no matching dimension version.

    Statuses are free text with unbounded cardinality, so their counts go to a table: see :func:`read_status_counts`.
    """

    loaded_rows: int
    dropped_rows: int
    rows_per_partition: dict[str, int]


def open_history_table(
    spark: SparkSession, path: str, partition_by: Sequence[str], layout: HistoryLayout
) -> Table:
    """Open an SCD Type 2 table. Closed versions are stored in separate files, which a nightly load never rewrites."""
    return Table(
        spark,
        path,
        partition_by,
        FileLayout(apart_by=layout.active_flag, key=layout.id_column),
    )


def load_history(
    records: DataFrame, table: Table, layout: HistoryLayout, load_no: int | None = None
) -> None:
    """Create an SCD Type 2 table, or insert the records after its watermark and close the versions they supersede."""
    max_values = table.greatest(
        layout.time_column, "load_no", *[layout.key] * layout.keyed
    )
    watermark = max_values[layout.time_column]
    new_df = records.filter(
        _is_after_watermark(layout.time_column, watermark)
    ).withColumn("load_no", lit(_resolve_load_no(load_no, max_values)))
    _pop_cached_max_key(table)
    if watermark is None:
        table.append(build_history(new_df, layout, table.partition_by), gather=False)
    elif not new_df.isEmpty():
        is_split_by_active_flag = table.filing.apart_by == layout.active_flag
        is_active = (
            table.filing.part(True)
            if is_split_by_active_flag
            else col(layout.active_flag)
        )
        active_df = table.read().filter(is_active)
        changes = extend_history(
            active_df, new_df, layout, max_values.get(layout.key, 0), table.partition_by
        )
        update(
            table,
            changes.closed,
            [layout.record_key],
            inserts=changes.added,
            within=is_active,
        )


def place_versions(records: DataFrame, table: Table, layout: HistoryLayout) -> None:
    """Merge records of any age into an SCD Type 2 table, ignoring its watermark and skipping existing records.

    New versions get consecutive surrogate keys after the current maximum. The new maximum is cached so that the next
    call only has to read the id ranges of its own records.
    """
    if not table.exists():
        table.append(
            build_history(checkpoint(records), layout, table.partition_by), gather=False
        )
        max_key = table.read().count()
    else:
        existing_df = table.near(records)
        max_key = _pop_cached_max_key(table)
        new_df = filter_versionable_records(records, layout).join(
            existing_df, layout.record_key, "left_anti"
        )
        if layout.keyed:
            max_key = max_key or table.greatest(layout.key)[layout.key] or 0
            new_df = with_global_row_number(
                new_df, layout.order, layout.key, first=max_key + 1
            )
            max_key += new_df.count()
        changes = extend_history(
            existing_df,
            new_df,
            replace(layout, keyed=False),
            partition_by=table.partition_by,
        )
        update(
            table,
            changes.closed,
            [layout.id_column, layout.record_key],
            inserts=changes.added,
        )
    if layout.keyed:
        (HadoopPath(table.spark, table.path) / _MAX_KEY_METADATA).write_draft(
            f"{max_key}\n"
        )


def load_dimension(
    spark: SparkSession,
    dimension: Dimension,
    source: str,
    target: str,
    load_no: int | None = None,
) -> DimensionReport:
    """Incrementally load the dimension at ``target`` from the clean table at ``source``."""
    require_distinct_paths(spark, source=source, target=target)
    table = open_history_table(
        spark, target, dimension.entity.partition_by, dimension.layout
    )
    load_history(
        with_row_locator(read_table(spark, source)), table, dimension.layout, load_no
    )

    total_count, active_count = (
        table.read().agg(count("*"), count_if(dimension.layout.active_flag)).first()
    )
    report = DimensionReport(
        total_count,
        active_count,
        100 * active_count / total_count if total_count else None,
    )
    logger.info("%s: %s", dimension.table_name, report)
    return report


def load_fact(
    spark: SparkSession,
    fact: Fact,
    source: str,
    dimension: str,
    target: str,
    load_no: int | None = None,
    keep_unmatched: bool = False,
    audit: Callable[[DataFrame], None] | None = None,
    ignore_mark: bool = False,
) -> FactReport:
    """Append the latest new record per id from the clean table at ``source`` to the fact table at ``target``.

    Rows get their surrogate key from an as-of join with the table at ``dimension``. Unmatched rows are dropped, or
    loaded with a null key if ``keep_unmatched`` is set. Loaded rows are immutable, so a recurring id has one row per
    load. ``audit`` can inspect the staged rows and abort the load before they are published. ``ignore_mark`` bypasses
    the watermark and compares the full source with the full fact table, which also picks up late-arriving records.
    """
    require_distinct_paths(spark, source=source, dimension=dimension, target=target)
    entity = fact.entity
    table = Table(spark, target, entity.partition_by)
    dimension_df = read_table(spark, dimension)
    max_values, key_lookup = run_concurrently(
        spark,
        [
            lambda: table.greatest("created_at", "load_no"),
            lambda: fact.dimension.in_force(dimension_df),
        ],
    )
    load_no = _resolve_load_no(load_no, max_values)
    is_new = _is_after_watermark(
        "created_at", None if ignore_mark else max_values["created_at"]
    )
    new_df = read_table(spark, source).filter(is_new)
    latest_df = incoming_df = get_latest_records(new_df, entity)

    # Only these columns go through the merge and the as-of join. Full rows are shuffled once, to their output files.
    key_columns = list(
        dict.fromkeys(
            [
                *entity.partition_by,
                *fact.merge_keys,
                fact.dimension.entity.id,
                "created_at",
            ]
        )
    )
    candidates_df = filter_new_rows(
        table, fact.shape(latest_df).select(key_columns), fact.merge_keys, within=is_new
    )
    # Each id has one latest record, so these columns are enough to join a surrogate key back to its rows.
    join_keys = [
        name
        for name in (*entity.partition_by, *fact.merge_keys)
        if name != "created_at"
    ]
    surrogate_keys_df = key_lookup.join(candidates_df, "created_at", "left").select(
        *join_keys, fact.dimension.key
    )
    if ignore_mark:
        # Most records are already loaded, so filter them out before the full-row shuffle.
        surrogate_keys_df = scratch_table(surrogate_keys_df)
        incoming_df = RowSelection(
            null_safe_semi_join(latest_df, surrogate_keys_df, [entity.id])
        ).keep(with_row_locator(new_df))
    fact_df = join_in_order(
        fact.shape(incoming_df.drop(*ROW_LOCATOR_COLUMNS)), surrogate_keys_df, join_keys
    ).withColumn("load_no", lit(load_no))

    # Compute the load only once: dropped rows are staged too, and all later steps read the staged files.
    is_dropped = lit(False) if keep_unmatched else col(fact.dimension.key).isNull()
    with table.loading(fact_df, withhold=is_dropped, gather=False) as staged_df:
        loaded_df = staged_df.filter(~is_dropped)
        if audit:
            audit(loaded_df)
        partition_counts = dict(
            staged_df.groupBy(when(~is_dropped, table.partition_name()))
            .count()
            .collect()
        )
        dropped_count = partition_counts.pop(None, 0)
        if fact.status and partition_counts:
            _write_status_counts(loaded_df, fact.status, target, load_no)
        if max_values["created_at"] is not None:
            _write_tombstones(latest_df, loaded_df, table, entity.id, is_new)
    report = FactReport(
        sum(partition_counts.values()),
        dropped_count,
        dict(sorted(partition_counts.items())),
    )
    logger.info("%s: %s", fact.table_name, report)
    return report


def get_latest_records(scan_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest record per id in a clean table scan, with its row locator. Full rows are not shuffled."""
    records_df = with_row_locator(scan_df)
    latest_selection = select_one_per_key(
        records_df,
        entity.id,
        lambda df: latest_per_key(df, [entity.id], entity.recency),
    )
    return latest_selection.keep(records_df)


def read_status_counts(spark: SparkSession, fact_path: str) -> DataFrame:
    """Read the ``row_count`` per status and ``load_no`` for the loads that added rows to a fact with a status column."""
    return read_table(spark, f"{fact_path}/{_STATUS_COUNTS_PATH}")


def read_current_fact_rows(
    spark: SparkSession, fact: Fact, fact_path: str
) -> DataFrame:
    """Read the fact rows of the latest processed record per id, omitting ids whose latest record produced no rows."""
    fact_df = read_table(spark, fact_path)
    record_keys = [fact.entity.id, "created_at"]
    processed_keys_df = fact_df.select(record_keys)
    if (HadoopPath(spark, fact_path) / _TOMBSTONES_PATH).names():
        processed_keys_df = processed_keys_df.unionByName(
            read_table(spark, f"{fact_path}/{_TOMBSTONES_PATH}")
        )
    latest_keys_df = processed_keys_df.groupBy(fact.entity.id).agg(
        F.max("created_at").alias("created_at")
    )
    return fact_df.join(latest_keys_df, record_keys, "left_semi")


def _is_after_watermark(column: str, watermark: str | None) -> Column:
    return lit(True) if watermark is None else col(column) > watermark


def _pop_cached_max_key(table: Table) -> int | None:
    """Return the cached maximum key, if any. Clear it, since the next load makes it stale and may fail midway."""
    cache_path = HadoopPath(table.spark, table.path) / _MAX_KEY_METADATA
    if not cache_path.exists():
        return None
    text = cache_path.read_text()
    cache_path.write_draft("")
    return int(text) if text.endswith("\n") else None


def _resolve_load_no(load_no: int | None, max_values: dict) -> int:
    return (max_values["load_no"] or 0) + 1 if load_no is None else load_no


def _write_status_counts(
    loaded_df: DataFrame, status: str, fact_path: str, load_no: int
) -> None:
    counts_df = loaded_df.groupBy(status, "load_no").agg(count("*").alias("row_count"))
    Table(
        loaded_df.sparkSession, f"{fact_path}/{_STATUS_COUNTS_PATH}", ["load_no"]
    ).append(counts_df, [f"load_no={load_no}"])


def _write_tombstones(
    latest_df: DataFrame,
    loaded_df: DataFrame,
    fact: Table,
    id_column: str,
    is_new: Column,
) -> None:
    """Tombstone the latest records that produced no rows (e.g. an order with no lines left) to supersede older rows."""
    record_keys = [id_column, "created_at"]
    present_keys_df = loaded_df.select(record_keys).union(
        fact.read().filter(is_new).select(record_keys)
    )
    # Unlike a join, partial aggregation shuffles each record once per task rather than once per line item.
    flagged_keys_df = latest_df.select(
        *record_keys, lit(False).alias("_present")
    ).union(present_keys_df.select(*record_keys, lit(True)))
    tombstones_df = (
        flagged_keys_df.groupBy(record_keys)
        .agg(F.max("_present").alias("_present"))
        .filter("NOT _present")
        .select(record_keys)
    )
    insert_new(
        Table(fact.spark, f"{fact.path}/{_TOMBSTONES_PATH}"),
        tombstones_df,
        record_keys,
        is_new,
    )
