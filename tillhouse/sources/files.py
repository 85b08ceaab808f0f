"""File pruning: read a subset of a directory's files without enumerating their names in the query.

Spark pushes file name predicates down to the file listing, so non-matching files are never opened.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    pmod,
    shiftright,
)
from pyspark.sql.types import IntegralType

FILE_PATH_COLUMN = "_metadata.file_path"

# Number of buckets for file paths and key ranges, which bounds the size of the generated IN lists.
SLOTS = 1 << 16

# Broadcast up to this many paths. Above that, the join shuffles the scanned rows.
MAX_BROADCAST_PATHS = 100_000


def filter_by_files(scan_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Filter a file scan to the rows whose source file is a ``path`` in ``files_df``, which is evaluated twice.

    A predicate on the paths' hash buckets prunes nearly all other files, and a semi join removes the false positives.
    """
    buckets, path_count = files_df.agg(
        expr(f"collect_set(pmod(xxhash64(path), {SLOTS}))"), count("*")
    ).first()
    pruned_df = scan_df.filter(
        f"pmod(xxhash64({FILE_PATH_COLUMN}), {SLOTS}) IN ({', '.join(map(str, buckets))})"
        if buckets
        else "false"
    )
    candidates_df = pruned_df.withColumn("_file", col(FILE_PATH_COLUMN))
    paths_df = files_df.select("path").toDF("_file")
    return candidates_df.join(
        broadcast(paths_df) if path_count <= MAX_BROADCAST_PATHS else paths_df,
        "_file",
        "left_semi",
    ).drop("_file")


@dataclass(frozen=True)
class FileLayout:
    """Defines how a partition's rows are split into files, encoded in the file names to allow pruning.

    Rows with different values of the boolean or integer column ``apart_by`` go to separate files. So do rows whose
    integer ``key`` falls in different ranges of ``2 ** range_bits`` values, and each file is sorted by that key.
    Files written with a different layout are never pruned by name.
    """

    apart_by: str | None = None
    key: str | None = None
    range_bits: int = 22

    def label(self, df: DataFrame) -> Column:
        """Return the file name prefix for each row."""
        prefix_parts = (
            [lit("p-"), col(self.apart_by).cast("string"), lit(".")]
            if self.apart_by
            else []
        )
        if self.is_ranged(df):
            prefix_parts += [
                lit(f"r{self.range_bits}-"),
                self._range().cast("string"),
                lit("."),
            ]
        return concat_ws("", *prefix_parts)

    def is_ranged(self, df: DataFrame) -> bool:
        """Return whether ``df`` has the key column with an integral type."""
        return self.key in df.columns and isinstance(
            df.schema[self.key].dataType, IntegralType
        )

    def part(self, value: bool | int) -> Column:
        """Return a file-pruning predicate that matches stored rows where ``apart_by`` equals ``value``."""
        file_name = col("_metadata.file_name")
        is_candidate_file = file_name.startswith(
            f"p-{value}.".lower()
        ) | ~file_name.startswith("p-")
        return is_candidate_file & (col(self.apart_by) == value)

    def near(self, df: DataFrame) -> Column:
        """Return a predicate that keeps every stored row whose key occurs in ``df`` and prunes other key ranges."""
        if not self.is_ranged(df):
            return lit(True)
        key = col(self.key)
        range_ids, min_key, max_key = df.agg(
            collect_set(self._range()), F.min(key), F.max(key)
        ).first()
        file_range_sql = f"regexp_extract(_metadata.file_name, '(^|[.])r{self.range_bits}-([0-9]+)[.]', 2)"
        in_list_sql = ", ".join(f"'{range_id}'" for range_id in ["", *range_ids])
        return expr(f"{file_range_sql} IN ({in_list_sql})") & (
            key.between(min_key, max_key) | key.isNull()
        )

    def _range(self) -> Column:
        return pmod(
            shiftright(coalesce(col(self.key).cast("long"), lit(0)), self.range_bits),
            lit(SLOTS),
        )
