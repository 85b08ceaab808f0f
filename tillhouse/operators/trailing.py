"""Rolling sums over a trailing time window that scale to heavily skewed keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, unix_seconds

from tillhouse.operators.joins import join_lookup

# Longer blocks duplicate fewer rows into the next block but produce larger window partitions.
WINDOWS_PER_BLOCK = 24


def with_rolling_sums(
    events: DataFrame,
    key: str,
    time_column: str,
    window_seconds: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add per-key rolling sums of ``measures`` over the trailing ``window_seconds``, inclusive of both bounds.

    Events are pre-aggregated per second and split into time blocks, each including a copy of the end of the previous
    block. The size of a window partition is therefore bounded by the block length, however skewed the key is.
    """
    block_seconds = window_seconds * WINDOWS_PER_BLOCK
    second = col("_second")
    current_block = floor(second / block_seconds)
    last_block = floor((second + window_seconds) / block_seconds)
    window = (
        Window.partitionBy(key, "_block")
        .orderBy("_second")
        .rangeBetween(-window_seconds, 0)
    )

    events_with_epoch = events.withColumn("_second", unix_seconds(time_column))
    rolling_sums = (
        events_with_epoch.groupBy(key, "_second")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .withColumn("_block", explode(sequence(current_block, last_block)))
        .withColumns({name: F.sum(name).over(window) for name in measures})
        .filter(col("_block") == current_block)
    )
    return join_lookup(
        events_with_epoch, rolling_sums, [key, "_second"], "inner"
    ).select(*events.columns, *measures)
