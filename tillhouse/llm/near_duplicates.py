"""Cluster near-duplicate texts as connected components under the Jaccard similarity of their word shingles.

1. Identical texts are collapsed into one node, whose MinHash signature is split into bands. Equal bands form an LSH
   bucket.
2. Each bucket forms a star graph: members are compared only with the earliest one, so n members yield n - 1 pairs.
3. If a bucket still spans several components, its members may be similar to each other. These texts are resolved
   exactly by prefix filtering, using star graphs over the few rare shingles that any matching pair must share.

Every edge is verified against the full shingle sets. Buckets are never collected, so they can be arbitrarily skewed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_last,
    col,
    desc,
    exists,
    explode,
    first,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import build_list_array, map_text_batches
from tillhouse.llm.components import connected_components, relabel_components
from tillhouse.llm.corpus import (
    join_results,
    deduplicate_by_key,
    unique_column_name,
    text_or_empty,
)
from tillhouse.llm.minhash import compute_lsh_buckets, hash_shingles, compute_signatures
from tillhouse.operators.joins import join_lookup
from tillhouse.session import scratch_table

# Run the final exact pass once the average number of stars per text is at most this. Does not affect results.
FEW_STARS = 50


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Two texts match if the Jaccard similarity of their shingles is at least ``percent``.

    With 32 bands of 5 bins, a pair at exactly 80 percent shares no bucket about 3 times in a million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_bins: int = 5

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_bins) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "The sizes must be positive, and the percentage between 1 and 100."
            )

    def reached_by(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets of the given sizes that share ``overlap`` shingles meet the Jaccard threshold."""
        return 100 * overlap.cast("long") >= self.percent * (
            size.cast("long") + other_size - overlap
        )


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` (whether the row has that id).

    Null, empty and whitespace-only texts have no shingles and match nothing, not even each other. Matching is by
    text, so rows that only share an id are not clustered. ``component_id`` is null only if all ids in the cluster are.
    """
    grouped = join_results(
        docs,
        _digest(),
        _cluster_texts(docs, likeness).select("key", "n_shingles", "component_id"),
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return grouped.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("doc_id"))}
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, with its smallest id, even if rows repeat. Texts without words are kept."""
    key_col, first_id_col, has_words_col = (
        unique_column_name(docs, name)
        for name in ("_digest", "_first_id", "_has_words")
    )
    canonical = _cluster_texts(docs, likeness).filter("is_first")
    canonical = canonical.select(
        col("key").alias(key_col),
        col("component_id").alias(first_id_col),
        col("n_shingles") > 0,
    )
    df = docs.withColumn(key_col, _digest()).join(
        scratch_table(canonical.toDF(key_col, first_id_col, has_words_col)), key_col
    )
    df = df.filter(~col(has_words_col) | col("doc_id").eqNullSafe(col(first_id_col)))
    df = df.withColumn(key_col, struct(key_col, "doc_id"))
    return deduplicate_by_key(df, key_col).drop(key_col, first_id_col, has_words_col)


def _digest() -> Column:
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def _cluster_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with its digest ``key``, ``n_shingles``, ``component_id`` and ``is_first``."""
    nodes = _build_minhash_nodes(docs, likeness)
    star_edges = _build_star_edges(nodes)
    sets = _build_shingle_sets(docs, nodes, star_edges, likeness)
    star_components = connected_components(
        scratch_table(
            _confirmed(star_edges.select("node", "neighbour"), sets, likeness)
        )
    )

    def with_component(df: DataFrame) -> DataFrame:
        return relabel_components(
            df.withColumn("component", col("node")), star_components
        )

    members = with_component(nodes.drop("buckets"))
    prefixes = _build_prefix_index(
        _find_unresolved_nodes(with_component(star_edges.drop("neighbour"))).join(
            sets, "node"
        ),
        likeness,
    )
    for merges in _iter_remaining_merges(prefixes, sets, likeness):
        members = relabel_components(members, merges)

    members = scratch_table(members)
    canonical = members.groupBy("component").agg(
        F.min("node").alias("first"), F.min("doc_id").alias("component_id")
    )
    return join_lookup(members, canonical, ["component"], "inner").select(
        col("digest").alias("key"),
        "n_shingles",
        "component_id",
        (col("node") == col("first")).alias("is_first"),
    )


def _build_minhash_nodes(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one ``node`` per distinct text with its LSH ``buckets``, numbered in order of smallest document id."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        row_indices, shingles = hash_shingles(texts, likeness.shingle_words)
        signatures = compute_signatures(
            row_indices, shingles, len(texts), likeness.bands * likeness.band_bins
        )
        buckets = compute_lsh_buckets(signatures, likeness.bands).view(np.int64).ravel()
        bucket_lists = build_list_array(
            np.arange(len(buckets)) // likeness.bands, buckets, len(texts)
        )
        return pa.StructArray.from_arrays(
            [np.bincount(row_indices, minlength=len(texts)), bucket_lists],
            ["n_shingles", "buckets"],
        )

    sketches = map_text_batches(
        compute_sketches, "n_shingles long, buckets array<long>"
    )
    return scratch_table(
        docs.select("doc_id", _digest().alias("digest"), sketches.alias("sketch"))
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch"))
        .orderBy(asc_nulls_last("doc_id"), "digest")
        .select(
            monotonically_increasing_id().alias("node"), "digest", "doc_id", "sketch.*"
        )
    )


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Pair the earliest node of each ``bucket``, as ``neighbour``, with every other ``node`` in that bucket."""
    entries = nodes.filter("n_shingles > 0").select(
        "node", explode("buckets").alias("bucket")
    )
    centres = entries.groupBy("bucket").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("size")
    )
    edges = join_lookup(
        entries, centres.filter("size > 1").drop("size"), ["bucket"], "inner"
    )
    return scratch_table(edges.filter("node <> neighbour"))


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, star_edges: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` only for nodes in a star. Storing them for all texts would take twice the corpus size."""

    def compute_shingle_lists(texts: pa.Array) -> pa.Array:
        row_indices, shingles = hash_shingles(texts, likeness.shingle_words)
        return build_list_array(row_indices, shingles.view(np.int64), len(texts))

    star_nodes = star_edges.select(
        explode(array("node", "neighbour")).alias("node")
    ).distinct()
    candidates = nodes.join(star_nodes, "node").select("digest", "node")
    texts = (
        docs.select(_digest().alias("digest"), "text")
        .dropDuplicates(["digest"])
        .join(candidates, "digest")
    )
    return scratch_table(
        texts.select(
            "node",
            map_text_batches(compute_shingle_lists, "array<long>").alias("shingles"),
        )
    )


def _confirmed(
    pairs: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``node``, ``neighbour``) pairs that meet the threshold. AQE handles skew from large stars."""
    joined = join_lookup(sets, pairs.distinct(), ["node"], "inner").join(
        sets.toDF("neighbour", "others"), "neighbour"
    )
    overlap = F.size(array_intersect("shingles", "others"))
    is_match = exists(
        array(overlap),
        lambda size: likeness.reached_by(size, F.size("shingles"), F.size("others")),
    )
    return joined.filter(is_match).select(pairs.columns)


def _find_unresolved_nodes(star_edges: DataFrame) -> DataFrame:
    """Return nodes that share a bucket with a node from another component but have not been compared with it."""
    buckets = star_edges.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_split")
    )
    return (
        join_lookup(star_edges, buckets.filter("is_split"), ["bucket"], "inner")
        .select("node", "component")
        .distinct()
    )


def _build_prefix_index(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Index each text by the shingles that could be the rarest one it shares with a match in another component.

    ``rest`` counts the text's cross-component shingles that are at least as frequent, which is an upper bound on the
    overlap of such a pair (Xiao et al., 2008). Texts that only share boilerplate with others produce no rows.
    """
    size = F.size("shingles").alias("size")
    entries = texts.select(
        "node", "component", size, explode("shingles").alias("shingle")
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    frequency_desc = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    return scratch_table(
        join_lookup(entries, shingle_stats.filter("crosses"), ["shingle"], "inner")
        .select(
            "shingle",
            "node",
            "component",
            "size",
            row_number().over(frequency_desc).alias("rest"),
        )
        .filter(likeness.reached_by(col("rest"), col("size"), col("rest")))
    )


def _iter_remaining_merges(
    prefixes: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield successive component merges that together cover all matches between the texts in ``prefixes``.

    The final pass uses every text outside a shingle's largest component as a pivot (star centre), so no pairs are
    generated within that component. While this would create too many stars, earlier passes try one pivot per shingle,
    until a pass merges nothing.
    """
    for attempt in count():
        counts_by_shingle = (
            prefixes.groupBy("shingle", "component").count().groupBy("shingle")
        )
        largest_component = max_by("component", struct("count", "component")).alias(
            "main"
        )
        shingle_stats = counts_by_shingle.agg(
            largest_component,
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        shingle_stats = scratch_table(shingle_stats.filter("outsiders > 0"))
        (avg_stars,) = shingle_stats.selectExpr(
            "sum(members * double(outsiders)) / sum(members)"
        ).first()
        if avg_stars is None:
            return
        if avg_stars <= FEW_STARS:
            break
        merges = _find_pivot_merges(
            _select_pivots(prefixes, attempt), prefixes, sets, likeness
        )
        if merges is None:
            break
        yield merges
        prefixes = scratch_table(relabel_components(prefixes, merges))

    final_pivots = prefixes.join(shingle_stats, "shingle").filter("component <> main")
    if (
        merges := _find_pivot_merges(final_pivots, prefixes, sets, likeness)
    ) is not None:
        yield merges


def _select_pivots(prefixes: DataFrame, seed: int) -> DataFrame:
    """Select one pivot per shingle: a text with the lowest share of unique shingles, as it is most likely to match."""
    priority = struct(col("rest") / col("size"), xxhash64(lit(seed), "node"))
    return (
        prefixes.groupBy("shingle")
        .agg(max_by(struct("*"), priority).alias("best"))
        .select("best.*")
    )


def _find_pivot_merges(
    pivots: DataFrame, prefixes: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame | None:
    """Compare each pivot with the texts of other components that share its shingle. Return the merges, or None."""
    pivots = pivots.select("shingle", "node", "component", "size", "rest").hint(
        "rebalance"
    )
    pivots = pivots.toDF(
        "shingle", "neighbour", "other_component", "other_size", "other_rest"
    )
    can_match = likeness.reached_by(
        least("rest", "other_rest"), col("size"), col("other_size")
    )
    pairs = (
        prefixes.join(pivots, "shingle")
        .filter("component <> other_component")
        .filter(can_match)
    )
    matches = _confirmed(
        pairs.select("node", "neighbour", "component", "other_component"),
        sets,
        likeness,
    )
    component_edges = scratch_table(
        matches.select("component", "other_component").toDF("node", "neighbour")
    )
    return None if component_edges.isEmpty() else connected_components(component_edges)
