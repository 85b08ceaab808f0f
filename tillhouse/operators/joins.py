"""Join helpers for nullable or skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, typically an aggregate of ``df``.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small, and otherwise splits skewed partitions of
    ``df`` across tasks. Skew join handling only applies when both sides come directly from a shuffle, which is not
    the case for an aggregate already partitioned by the key. The rebalance hint forces that shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``, treating nulls as equal."""
    return _null_safe_join(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose keys do not occur in ``right``, treating nulls as equal."""
    return _null_safe_join(left, right, keys, "left_anti")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right = right.select(*[col(key).alias(f"_other_{key}") for key in keys])
    return left.join(
        right, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )
