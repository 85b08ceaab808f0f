"""Build a suffix array with longest common prefixes (LCP) over many integer sequences by distributed prefix doubling.

Suffixes are sorted by their *blocks*: the lexicographic names of consecutive substrings, where equal substrings get
equal names and names preserve sort order. Each pass names the current prefixes by rank and appends to every suffix
the names of the prefixes that follow it, multiplying the prefix length. Iteration stops when no two suffixes tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    zip_with,
)

from tillhouse.operators.ordered import with_global_row_number, with_adjacent_values
from tillhouse.operators.records import union_all
from tillhouse.session import scratch_table

# Appending seven names instead of one performs three doublings with a single sort (Dementiev et al., 2008).
DOUBLINGS_PER_PASS = 3


def build_suffix_array(
    symbols: DataFrame, doublings: int = DOUBLINGS_PER_PASS
) -> DataFrame:
    """Add each row's suffix ``length``, zero-based ``rank``, and ``lcp`` with the suffix of the previous rank.

    Each input row holds the ``symbol`` (a long) at an ``index`` of a ``sequence``. A suffix ends at the end of its
    sequence or at a gap in the indices, and sorts before any suffix that extends it. Equal suffixes are ordered by
    sequence and index.
    """
    sequence_window = Window.partitionBy("sequence").orderBy("index")
    segment_window = Window.partitionBy("sequence", "stretch")

    def lead_values(col_name: str, offsets: range) -> Column:
        return array_compact(
            array(
                *(
                    lead(col_name, offset).over(segment_window.orderBy("index"))
                    for offset in offsets
                )
            )
        )

    prefix_len = 1 << doublings
    block_offsets = [*range(prefix_len)]
    suffixes = scratch_table(
        symbols.withColumn("stretch", col("index") - row_number().over(sequence_window))
        .withColumn("stretch_size", count("*").over(segment_window))
        .withColumn("length", F.max("index").over(segment_window) - col("index") + 1)
        .withColumn("blocks", lead_values("symbol", range(prefix_len)))
        .drop("symbol")
    )
    resolved = []
    while True:
        # A contiguous segment that fits within the prefix length needs no more passes, and no other depends on it.
        unresolved = suffixes.filter(col("stretch_size") > prefix_len)
        prefix_ranks = _rank_prefixes(unresolved, prefix_len)
        if prefix_ranks.filter("tied").isEmpty():
            break
        resolved.append(suffixes.filter(col("stretch_size") <= prefix_len))
        offsets = range(prefix_len, prefix_len << doublings, prefix_len)
        extended = unresolved.join(prefix_ranks, "blocks").withColumn(
            "blocks", concat("blocks", lead_values("name", offsets))
        )
        suffixes = scratch_table(extended.select(suffixes.columns))
        block_offsets += offsets
        prefix_len <<= doublings

    all_suffixes = union_all([*resolved, suffixes]).drop("stretch", "stretch_size")
    ranked = with_global_row_number(
        all_suffixes, ["blocks", "length", "sequence", "index"], "rank", first=0
    )
    long_suffixes = union_all([*resolved[1:], suffixes])
    return _with_lcp(
        ranked,
        long_suffixes,
        [*block_offsets, prefix_len],
        1 << doublings,
        len(resolved),
    )


def _rank_prefixes(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Assign an order-preserving ``name`` to each distinct block list, so frequent prefixes are sorted only once."""
    prefixes = suffixes.groupBy("blocks").agg(
        (count_if(col("length") > prefix_len) > 1).alias("tied")
    )
    return scratch_table(
        prefixes.orderBy("blocks").withColumn("name", monotonically_increasing_id())
    )


def _with_lcp(
    ranked: DataFrame,
    long_suffixes: DataFrame,
    offsets: list[int],
    initial_prefix_len: int,
    n_passes: int,
) -> DataFrame:
    """Add ``lcp`` by comparing adjacent suffixes block by block.

    If the first mismatch is in a multi-symbol block, refine the result by comparing the suffixes that start there.
    """

    def common_prefix_length(left_col: str, right_col: str) -> Column:
        matches = zip_with(
            left_col, right_col, lambda left, right: left.eqNullSafe(right)
        )
        n_matching = array_position(array_append(matches, False), False) - 1
        return coalesce(get(lit(offsets), n_matching.cast("int")), lit(0))

    def join_blocks_at_lcp(
        pairs: DataFrame, col_prefix: str, output_col: str
    ) -> DataFrame:
        join_keys = {
            "at_sequence": col(f"{col_prefix}sequence"),
            "at_index": col(f"{col_prefix}index") + col("lcp"),
        }
        blocks = long_suffixes.select("sequence", "index", "blocks").toDF(
            *join_keys, output_col
        )
        return (
            pairs.drop(output_col)
            .withColumns(join_keys)
            .join(blocks, list(join_keys), "left")
        )

    lag_cols = {
        f"previous_{name}": name for name in ("sequence", "index", "length", "blocks")
    }
    max_lcp = least("length", "previous_length")
    pairs = with_adjacent_values(ranked, [], "rank", -1, lag_cols)
    pairs = pairs.withColumn(
        "lcp", least(common_prefix_length("blocks", "previous_blocks"), max_lcp)
    )

    is_exact = (col("lcp") < initial_prefix_len) | (col("lcp") == max_lcp)
    refined = pairs.filter(~is_exact)
    for _ in range(n_passes):
        refined = join_blocks_at_lcp(
            join_blocks_at_lcp(refined, "", "blocks"), "previous_", "previous_blocks"
        )
        refined = refined.withColumn(
            "lcp",
            least(
                col("lcp") + common_prefix_length("blocks", "previous_blocks"), max_lcp
            ),
        )
    columns = [*ranked.drop("blocks").columns, "lcp"]
    return pairs.filter(is_exact).select(columns).union(refined.select(columns))
