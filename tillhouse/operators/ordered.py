"""Row numbers, lead/lag and running aggregates without a window over an entire table or key.

Rows are range-partitioned by their sort order into partitions of similar size, so a hot key spans several
partitions. Each partition is processed independently and then adjusted using a summary of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillhouse.session import checkpoint

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, like ``row_number()`` over an unpartitioned window.

    ``order_by`` must uniquely identify each row. The partitions are checkpointed because range boundaries are
    sampled: recomputing them, for example after executor loss, could produce different boundaries.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_slice": spark_partition_id(),
                output_column: monotonically_increasing_id() % (1 << _ROW_BITS),
            }
        )
    )
    row_counts = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=first,
    )
    partition_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return partitioned.withColumn(
        output_column, partition_offset + col(output_column)
    ).drop("_slice")


def with_adjacent_values(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    offset: int,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Add ``lead`` (offset 1) or ``lag`` (offset -1) values within ``keys``.

    ``position_column`` must come from :func:`with_global_row_number`. ``column_mapping`` maps each new column to its
    source column in the adjacent row. The self-join uses the unique row number, so it is not affected by key skew.
    """
    shifted = df.select(
        *keys,
        (col(position_column) - offset).alias(position_column),
        *[col(source).alias(target) for target, source in column_mapping.items()],
    )
    return df.join(shifted, [*keys, position_column], "left")


def join_in_order(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Null-safe inner join of ``df`` to ``lookup_df``, whose non-key columns must be determined by ``keys``.

    The result is range-partitioned and sorted by the keys. If they start with a table's partition columns, the
    join's single shuffle also clusters the rows for writing.
    """
    lookup_values = struct(*[name for name in lookup_df.columns if name not in keys])
    return (
        df.unionByName(
            lookup_df.select(*keys, lookup_values.alias("_added")),
            allowMissingColumns=True,
        )
        .repartitionByRange(*keys)
        .withColumn(
            "_found",
            F.first("_added", ignorenulls=True).over(Window.partitionBy(*keys)),
        )
        .filter("_added IS NULL AND _found IS NOT NULL")
        .select(*df.columns, "_found.*")
    )


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[str], Column],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the aggregate of ``value_column`` over all preceding rows with the same keys; null for the first row.

    ``agg_fn`` must give the same result when applied to its own partial aggregates, as ``F.sum``, ``F.min`` and
    ``F.max`` do, because the aggregate of the preceding partitions is prepended to each partition as an extra row.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned.groupBy(*keys, "_slice")
        .agg(agg_fn(value_column).alias(value_column))
        .withColumns(
            {
                value_column: agg_fn(value_column).over(preceding_partitions),
                "_carried": lit(True),
            }
        )
        .filter(col(value_column).isNotNull())
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(asc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(output_column, agg_fn(value_column).over(preceding_rows))
        .filter(col("_carried").isNull())
        .drop("_slice", "_carried")
    )
