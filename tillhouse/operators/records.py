"""Per-key ranking, deduplication and other small DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    shiftright,
    when,
)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_column``.

    Spark plans this as a window group limit on both sides of the shuffle: each input task emits at most ``n`` rows
    per key, so a hot key does not overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by the ``recency`` columns."""
    return top_n_per_key(rows, keys, [desc(name) for name in recency], 1, "_rank").drop(
        "_rank"
    )


def deduplicate_records(rows: DataFrame, record_key: str) -> DataFrame:
    """Deduplicate on ``record_key``, keeping the earliest ``landed_at``. Comparing only the key allows column pruning."""
    return top_n_per_key(rows, [record_key], ["landed_at"], 1, "_rank").drop("_rank")


def count_distinct_ids(
    rows: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Return one row with the exact distinct count of an integer column.

    Up to 64 consecutive ids are packed into one bitmap word to reduce the shuffle size.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(id_column, lit(64)).cast("int")
    )
    bitmaps = rows.groupBy(shiftright(id_column, 6)).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return bitmaps.agg(coalesce(F.sum(bit_count("_bits")), lit(0)).alias(output_column))


def explode_rule_violations(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row once per violated rule, with its ``rule_name``.

    A rule is violated when its condition is true; a null condition is not a violation.
    """
    violated_rules = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    return rows.withColumn("rule_name", explode(violated_rules)).filter(
        col("rule_name").isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
