"""Bitmap-based selection of wide stored rows without shuffling them.

A row locator is a row's file hash and its index within that file. A selection is computed from the locators and the
few columns it depends on, then stored as one bit per row. The bitmaps are applied to the full rows in the scan tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    broadcast,
    col,
    conv,
    count,
    expr,
    getbit,
    shiftright,
    substring,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillhouse.functions.convert import flag
from tillhouse.session import scratch_table
from tillhouse.sources.files import FILE_PATH_COLUMN

ROW_LOCATOR_COLUMNS = _FILE, _ROW = "_file_hash", "_row_index"

# Number of rows covered by one Spark bitmap.
ROWS_PER_BLOCK = 32_768

# Broadcast up to this many bitmaps (4 kB each). Above that, fall back to a shuffle join.
BROADCAST_BLOCKS = 8192

# Up to this row count, a shuffle is cheaper than the work needed to avoid it.
FEW_ROWS = 65_536


def with_row_locator(scan_df: DataFrame) -> DataFrame:
    """Add the ``ROW_LOCATOR_COLUMNS`` to a Parquet scan, which may already be filtered."""
    return scan_df.withColumns(
        {_FILE: xxhash64(FILE_PATH_COLUMN), _ROW: col("_metadata.row_index")}
    )


class RowSelection:
    """Bitmaps of the row locators in ``selected_df``, unioned with those in ``besides``. Materialized once, eagerly."""

    def __init__(self, selected_df: DataFrame, besides: RowSelection | None = None):
        bitmap_agg = bitmap_construct_agg(col(_ROW) % ROWS_PER_BLOCK)
        bitmaps_df = selected_df.groupBy(_FILE, _block().alias("_block")).agg(
            bitmap_agg.alias("_bits")
        )
        if besides:
            combined_df = bitmaps_df.unionByName(besides._bitmaps)
            bitmaps_df = combined_df.groupBy(_FILE, "_block").agg(
                bitmap_or_agg("_bits").alias("_bits")
            )
        self._bitmaps = scratch_table(bitmaps_df)
        self._blocks, row_count = self._bitmaps.agg(
            count("*"), F.sum(bitmap_count("_bits"))
        ).first()
        self.are_few = (row_count or 0) <= FEW_ROWS

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is true for selected rows. ``df`` must have row locators."""
        bitmaps_df = (
            broadcast(self._bitmaps)
            if self._blocks <= BROADCAST_BLOCKS
            else self._bitmaps
        )
        bit_index = (col(_ROW) % ROWS_PER_BLOCK).cast("int")
        byte_value = conv(
            F.hex(substring("_bits", shiftright(bit_index, 3) + 1, 1)), 16, 10
        ).cast("int")
        joined_df = df.withColumn("_block", _block()).join(
            bitmaps_df, [_FILE, "_block"], "left"
        )
        return joined_df.select(
            *df.columns, flag(getbit(byte_value, bit_index % 8) == 1).alias(name)
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose locators are in the selection."""
        return self.flag(df, "_marked").filter("_marked").drop("_marked")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose locators are not in the selection."""
        return self.flag(df, "_marked").filter("NOT _marked").drop("_marked")


def select_one_per_key(
    df: DataFrame, key: str, deduplicate: Callable[[DataFrame], DataFrame]
) -> RowSelection:
    """Select the row that ``deduplicate`` keeps for each key. ``df`` must have row locators.

    On large inputs, rows with a unique key skip deduplication. A hash of a wide key is enough to prove uniqueness.
    """
    if df.count() <= FEW_ROWS:
        return RowSelection(deduplicate(df))
    compact_key = (
        col(key) if isinstance(df.schema[key].dataType, IntegralType) else xxhash64(key)
    )
    key_counts_df = df.groupBy(compact_key).agg(
        count("*").alias("_rows"),
        *[F.max(name).alias(name) for name in ROW_LOCATOR_COLUMNS],
    )
    unique_selection = RowSelection(key_counts_df.filter("_rows = 1"))
    return RowSelection(
        deduplicate(unique_selection.drop(df)), besides=unique_selection
    )


def _block() -> Column:
    return expr(f"{_ROW} div {ROWS_PER_BLOCK}")
