"""Market basket analysis. Results are exact and include the largest baskets without enumerating their item pairs.

Baskets are represented as ``members``: rows of ``basket, size, copies, item``, one per distinct item in a basket.
Baskets with identical items are deduplicated, and ``copies`` holds their count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.records import top_n_per_key
from tillhouse.session import checkpoint, scratch_table

# Baskets with more items than this may be deferred during candidate generation.
LARGE_BASKET_THRESHOLD = 32

# Broadcast up to this many item scores (16 bytes each); use a shuffle join above that.
MAX_BROADCAST_SCORES = 2_000_000

TILE_SIZE = 128

_MEMBERS_PER_TASK = 4_000_000
_CHECKPOINT_INTERVAL = 5
_WORD_BITS = 6


def explode_basket_items(df: DataFrame, basket_column: str, items: str) -> DataFrame:
    """Explode each basket's ``items`` array into member rows, dropping null and duplicate items."""
    return (
        df.select(
            basket_column,
            sort_array(array_distinct(array_compact(items))).alias("items"),
        )
        .groupBy("items")
        .agg(F.min(basket_column).alias("basket"), count("*").alias("copies"))
        .select(
            "basket",
            array_size("items").alias("size"),
            "copies",
            explode_outer("items").alias("item"),
        )
        .filter(col("item").isNotNull())
    )


def find_frequent_itemsets(
    members: DataFrame,
    min_support: int,
    max_size: int,
    long_basket: int = LARGE_BASKET_THRESHOLD,
) -> list[DataFrame]:
    """Return the itemsets found in at least ``min_support`` baskets, one DataFrame per size from 1 to ``max_size``.

    The DataFrame for size n has the columns ``item_1`` to ``item_n``, in ascending item order, and ``basket_count``.
    As in Apriori, itemsets grow one item at a time, and only where two frequent itemsets that differ in their last
    item occur in the same basket.
    """
    frequent_itemsets = []
    candidates = members.withColumnRenamed("item", "item_1")
    for size in range(1, max_size + 1):
        item_columns = [f"item_{index}" for index in range(1, size + 1)]
        counts = candidates.groupBy(*item_columns).agg(
            F.sum("copies").alias("basket_count")
        )
        frequent_itemsets.append(
            scratch_table(counts.filter(col("basket_count") >= min_support))
        )
        if size < max_size:
            occurrences = scratch_table(
                candidates.join(frequent_itemsets[-1], item_columns, "left_semi")
            )
            candidates = _extend_itemsets(
                occurrences, item_columns, min_support, long_basket
            )
    return frequent_itemsets


def _extend_itemsets(
    occurrences: DataFrame, items: list[str], min_support: int, long_basket: int
) -> DataFrame:
    """Return every occurrence of each candidate itemset that is one item larger and can still be frequent.

    Each itemset defers up to ``min_support - 1`` of its largest baskets. An extension that occurs only in those
    cannot reach the minimum support, so candidates are generated from the other baskets and only looked up in the
    deferred ones.
    """
    *prefix, last_item = items
    next_item = f"item_{len(items) + 1}"
    extensions = occurrences.select("basket", *prefix, col(last_item).alias(next_item))

    large_baskets = occurrences.filter(col("size") > long_basket)
    deferrable = large_baskets.filter(col("copies") < min_support)
    deferred = (
        top_n_per_key(
            deferrable, items, [desc("size"), "basket"], min_support - 1, "_rank"
        )
        .withColumn(
            "_held", F.sum("copies").over(Window.partitionBy(*items).orderBy("_rank"))
        )
        .filter(col("_held") < min_support)
        .drop("_rank", "_held")
    )
    expandable = occurrences.filter(col("size") <= long_basket).unionByName(
        large_baskets.join(deferred, ["basket", *items], "left_anti")
    )
    candidates = expandable.join(extensions, ["basket", *prefix]).filter(
        col(last_item) < col(next_item)
    )
    deferred_candidates = deferred.join(
        candidates.select(*items, next_item).distinct(), items
    )
    return candidates.unionByName(
        deferred_candidates.join(
            extensions, ["basket", *prefix, next_item], "left_semi"
        )
    )


def count_neighbours(members: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``neighbour_count``, the number of distinct items it shares a basket with.

    An item's largest basket is counted from its size alone, so a single large basket is never expanded into pairs.
    Its other baskets are expanded as sparse bitmaps (64 integer item ids per word) to find the additional
    neighbours. That work is split into tiles of bounded size and distributed across all tasks.
    """
    largest = members.groupBy("item").agg(
        F.max(struct("size", "basket")).alias("longest")
    )
    largest = scratch_table(
        largest.select("item", "longest.*").toDF(
            "item", "longest_size", "longest_basket"
        )
    )
    bits = bit_or(expr(f"shiftleft(1L, int(item & {2**_WORD_BITS - 1}))")).alias("bits")
    words = scratch_table(
        members.groupBy(
            "basket", "size", shiftright("item", _WORD_BITS).alias("word")
        ).agg(bits)
    )

    other_baskets = members.join(largest, "item").filter("basket <> longest_basket")
    bitmaps = (
        basket_tiles(other_baskets, words)
        .select(inline("items"), "words")
        .select("item", "longest_basket", inline("words"))
        .groupBy("item", "longest_basket", "word")
        .agg(bit_or("bits").alias("bits"))
    )
    counted = words.select("basket", "word", "bits").toDF(
        "longest_basket", "word", "credited"
    )
    new_bits = col("bits").bitwiseAND(bitwise_not(coalesce("credited", lit(0))))
    extra = bitmaps.join(counted, ["longest_basket", "word"], "left").select(
        "item", bit_count(new_bits).alias("n")
    )
    counts = extra.union(largest.select("item", col("longest_size") - 1))
    return counts.groupBy("item").agg(F.sum("n").alias("neighbour_count"))


def basket_tiles(members: DataFrame, words: DataFrame) -> DataFrame:
    """Split the cross product of each basket's members and bitmap words into tiles.

    Each tile is a row with an ``items`` array and a ``words`` array of up to roughly ``TILE_SIZE`` elements each.
    """
    num_blocks = ceil(col("size") / TILE_SIZE)

    def collect_blocks(df: DataFrame, output_column: str, *columns: str) -> DataFrame:
        block_id = pmod(xxhash64(columns[0]), num_blocks).alias(
            f"{output_column}_block"
        )
        return df.groupBy("basket", "size", block_id).agg(
            collect_list(struct(*columns)).alias(output_column)
        )

    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        collect_blocks(members, "items", "item", "longest_basket")
        .withColumn("words_block", explode(sequence(lit(0), num_blocks - 1)))
        .join(
            collect_blocks(words, "words", "word", "bits"),
            ["basket", "size", "words_block"],
        )
        # An explicit partition count stops adaptive query execution (AQE) from coalescing the small partitions.
        .repartition(num_partitions, "basket", "items_block", "words_block")
    )


def compute_cooccurrence_pagerank(
    members: DataFrame,
    steps: int,
    damping: float,
    broadcast_scores: int = MAX_BROADCAST_SCORES,
) -> DataFrame:
    """Return each co-occurring ``item`` with its PageRank ``score``, weighting edges by the number of shared baskets.

    The edges are never materialised. An item contributes an equal share of its score to every other item in each of
    its baskets, so it receives from a basket the sum of all contributions minus its own. Each iteration is therefore
    linear in the number of member rows.
    """
    link_weight = F.sum(col("copies") * (col("size") - 1)).alias("link_weight")
    linked_members = members.filter("size > 1")
    item_stats = linked_members.groupBy("item").agg(
        link_weight, count("*").alias("baskets")
    )
    item_count, member_count = item_stats.agg(
        greatest(count("*"), lit(1)), sum_or_zero("baskets")
    ).first()

    contribution = (col("score") / col("link_weight")).alias("share")
    received = (F.sum("share").over(Window.partitionBy("basket")) - col("share")).alias(
        "received"
    )
    new_score = (
        (1 - damping) / item_count + damping * F.sum(col("copies") * col("received"))
    ).alias("score")

    # Persist partitioned by basket so that an iteration with broadcast scores shuffles only partial sums.
    num_partitions = max(
        members.sparkSession.sparkContext.defaultParallelism,
        member_count // _MEMBERS_PER_TASK,
    )
    linked_members = (
        linked_members.repartition(num_partitions, "basket")
        .sortWithinPartitions("basket")
        .persist()
    )
    try:
        scores = item_stats.withColumn("score", lit(1 / item_count))
        for iteration in range(1, steps + 1):
            contributions = scores.select("item", contribution)
            if item_count <= broadcast_scores:
                joined = linked_members.join(broadcast(contributions), "item")
            else:
                joined = join_lookup(linked_members, contributions, ["item"], "inner")
            scores = (
                joined.select("item", "size", "copies", received)
                .groupBy("item")
                .agg(link_weight, new_score)
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == steps:
                scores = checkpoint(scores)
        return scores.select("item", "score")
    finally:
        linked_members.unpersist()
