"""As-of (point-in-time) join: match each fact to the version of its key that was valid at the fact's timestamp.

A naive range join compares each fact with every version of its key, which is quadratic for a key with many facts
and many versions. Long histories are therefore split into a hierarchy of time buckets (``era`` in parameter and
column names), each holding a few consecutive versions or smaller buckets. A fact first resolves its bucket and then
joins on key and bucket, which also spreads a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, max_by, nvl, struct

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import with_global_row_number
from tillhouse.session import scratch_table

# Maximum number of versions, or child buckets, that a fact is compared with in one join.
VERSIONS_PER_BUCKET = 128

# Broadcast up to this many time buckets (about 50 bytes each); use a shuffle join above that.
BROADCAST_ERAS = 500_000

_ROOT_BUCKET = -1


class AsOfLookup:
    """A history table prepared for repeated as-of joins that look up its ``value_columns``.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, or null if open-ended). Versions
    of the same ``key`` must not overlap.
    """

    def __init__(
        self,
        versions: DataFrame,
        key: str,
        value_columns: Sequence[str],
        valid_from: str = "effective_from",
        valid_to: str = "effective_to",
        era_size: int = VERSIONS_PER_BUCKET,
    ):
        self._key = key
        self._values = tuple(value_columns)
        periods = (
            versions.select(key, valid_from, valid_to, struct(*value_columns))
            .toDF("_key", "_start", "_end", "_found")
            .filter("_end IS NULL OR _start < _end")
        )
        self._eras, self._periods = _split_into_time_buckets(periods, era_size)

    def join(self, facts: DataFrame, at: str, how: str = "inner") -> DataFrame:
        """Add the values valid at each fact's timestamp column ``at``, replacing fact columns of the same name.

        Unmatched facts are dropped, or kept with nulls if ``how`` is ``left``.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"An as-of join is 'inner' or 'left', not {how!r}.")
        event_time, end = col(at), col("_end")
        same_bucket = (col(self._key) == col("_key")) & (col("_era") == col("_part_of"))
        condition = (
            same_bucket
            & (col("_start") <= event_time)
            & (end.isNull() | (event_time < end))
        )

        df = facts.withColumn("_era", lit(_ROOT_BUCKET))
        for buckets in self._eras:
            df = df.join(buckets, condition, "left").select(
                *facts.columns, nvl("_found", "_era").alias("_era")
            )
        fact_columns = [name for name in facts.columns if name not in self._values]
        return df.join(self._periods, condition, how).select(*fact_columns, "_found.*")


def _split_into_time_buckets(
    periods: DataFrame, era_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the bucket levels of long histories, coarsest first, and all periods.

    The ``_part_of`` column of each row holds its parent bucket.
    """
    parent_bucket = lit(_ROOT_BUCKET).alias("_part_of")
    hot_keys = periods.groupBy("_key").count().filter(col("count") > era_size)
    key_count, period_count, max_versions = hot_keys.agg(
        count("*"), F.sum("count"), F.max("count")
    ).first()
    if not key_count:
        return [], periods.select("*", parent_bucket)

    if key_count <= BROADCAST_ERAS:
        # Without the hint, Spark shuffles all periods twice before detecting that the key set is small.
        hot_keys = broadcast(hot_keys)
    cold_df = join_lookup(periods, hot_keys, ["_key"], "left_anti").select(
        "*", parent_bucket
    )
    hot_df = with_global_row_number(
        join_lookup(periods, hot_keys, ["_key"], "left_semi"),
        ["_key", "_start"],
        "_place",
    )
    bucket_sizes = [era_size]
    while bucket_sizes[0] * era_size < max_versions:
        bucket_sizes.insert(0, bucket_sizes[0] * era_size)

    levels = []
    for bucket_size in bucket_sizes:
        bucket_id = expr(f"_place div {bucket_size}")
        buckets = hot_df.groupBy("_key", parent_bucket, bucket_id.alias("_found")).agg(
            F.min("_start").alias("_start"), max_by("_end", "_start").alias("_end")
        )
        max_buckets = period_count // bucket_size + 2 * key_count
        levels.append(broadcast(buckets) if max_buckets <= BROADCAST_ERAS else buckets)
        parent_bucket = bucket_id.alias("_part_of")
    return levels, scratch_table(
        cold_df.unionByName(hot_df.select(*periods.columns, parent_bucket))
    )
