"""Copy-on-write table merges. Inserts only append files, and updates rewrite only the affected files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.operators.joins import null_safe_anti_join
from tillhouse.operators.ordered import join_in_order
from tillhouse.session import checkpoint, scratch_table
from tillhouse.sources.places import ROW_LOCATOR_COLUMNS, RowSelection
from tillhouse.sources.table import Table

STEP_COLUMN = "step"


def filter_new_rows(
    table: Table, rows: DataFrame, keys: Sequence[str], within: Column | None = None
) -> DataFrame:
    """Return the rows whose keys are not yet in the table.

    ``within`` is a predicate that every matching table row must satisfy, used to prune the scan. The scan is also
    pruned by the table's file layout key (see ``Table.filing``), so rows with equal ``keys`` must agree on that key.
    """
    if not table.exists():
        return rows
    existing = table.near(rows) if within is None else table.near(rows).filter(within)
    return null_safe_anti_join(rows, existing, keys)


def insert_new(
    table: Table, rows: DataFrame, keys: Sequence[str], within: Column | None = None
) -> None:
    """Insert-only merge: append the result of :func:`filter_new_rows`. Rows sharing a new key are not deduplicated."""
    table.append(filter_new_rows(table, rows, keys, within))


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Insert rows with new keys and replace those with existing keys. A row may move between partitions.

    By default ``rows`` overwrite existing rows. If given, ``merge_fn`` receives the union of existing and incoming
    rows and reduces it to one row per key, such as the latest or the sum. ``rows`` is evaluated twice, so it must be
    deterministic.
    """
    if not table.exists():
        table.append(merge_fn(rows) if merge_fn else rows)
        return
    incoming_keys = rows.select(*keys).distinct()
    files, existing = table.files_holding(incoming_keys)
    if merge_fn:
        table.append(merge_fn(existing.unionByName(rows)), replacing=files)
    else:
        table.append(
            null_safe_anti_join(existing, incoming_keys, keys).unionByName(rows),
            replacing=files,
        )


def update(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    inserts: DataFrame | None = None,
    within: Column | None = None,
) -> None:
    """Update matching table rows with the non-key columns of ``changes``, and append ``inserts`` in the same write.

    ``changes`` must have one row per key and be deterministic, as it is evaluated twice. ``within`` is a predicate
    that every row to be updated must satisfy. Only the updated rows are shuffled, and only once: the other rows in
    their files are copied by the tasks that read them, and ``inserts`` keeps its partitioning.
    """
    files, existing = table.files_holding(
        changes.select(*keys), within, with_places=True
    )
    change = col("_change")
    join_condition = [col(key).eqNullSafe(change[key]) for key in keys]
    value_columns = [name for name in changes.columns if name not in keys]
    locator_columns = [*table.partition_by, *ROW_LOCATOR_COLUMNS]
    matched = existing.join(
        changes.select(struct("*").alias("_change")), join_condition
    )
    row_updates = scratch_table(
        matched.select(
            *locator_columns,
            *[change[name].alias(f"_new_{name}") for name in value_columns],
        )
    )
    affected_rows = RowSelection(row_updates)
    updated = (
        join_in_order(affected_rows.keep(existing), row_updates, locator_columns)
        .withColumns({name: col(f"_new_{name}") for name in value_columns})
        .select(existing.columns)
    )
    rewritten = updated.unionByName(affected_rows.drop(existing)).drop(
        *ROW_LOCATOR_COLUMNS
    )
    table.append(
        rewritten if inserts is None else rewritten.unionByName(inserts),
        replacing=files,
        gather=False,
    )


def add_to_totals(
    totals: Table,
    ledger: Table,
    entries: DataFrame,
    compute_increments: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> None:
    """Append ``entries`` to the ledger and add their increments to the per-key totals, summing non-key columns.

    Each total records the ``step`` that last updated it. New entries are tagged with the next step, and the ledger
    must be partitioned by step. All entries of that step are then applied to the totals, including any left by a run
    that failed between the two writes. Steps are derived from the tables alone, so each entry is counted exactly once
    across stream restarts.
    """
    step = (totals.greatest(STEP_COLUMN)[STEP_COLUMN] or 0) + 1
    step_tag = {STEP_COLUMN: lit(step).cast("bigint")}
    ledger.append(entries.withColumns(step_tag))
    increments = compute_increments(ledger.read().filter(ledger.filing.part(step)))
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in increments.dtypes
        if name not in keys
    ]
    tagged = checkpoint(increments.withColumns(step_tag))
    upsert(
        totals,
        tagged,
        keys,
        lambda rows: rows.groupBy(*keys).agg(
            *sums, F.max(STEP_COLUMN).alias(STEP_COLUMN)
        ),
    )
