"""Product recommendations based on the purchases of other customers in the same buyer community.

Communities are detected by label propagation on the bipartite customer-product graph (Barber and Clark, 2009), so their
number is determined by the data. There are no product-product pairs and no customer-catalogue cross join, so training
and scoring both scale linearly with the number of purchases.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.defaults import HALF_YEAR_START
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import with_global_row_number
from tillhouse.operators.records import top_n_per_key
from tillhouse.plans.shop import open_shop
from tillhouse.plans.star import order_lines
from tillhouse.session import run_concurrently, scratch_table

logger = logging.getLogger(__name__)

# Number of times each customer's community label is updated.
NUM_ITERATIONS = 4

# Modularity resolution. For a positive gain, a community must contain more than this multiple of the share of a node's
# purchases expected from its size alone.
RESOLUTION = 4.0

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_RANKS_PER_BLOCK = 1024


def get_first_purchases(lines: DataFrame) -> DataFrame:
    """Return the first purchase date for each customer and product."""
    return (
        lines.filter(col("product_id").isNotNull())
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(F.min("order_date").alias("bought_on"))
    )


def detect_buyer_communities(
    purchases: DataFrame,
    num_iterations: int = NUM_ITERATIONS,
    resolution: float = RESOLUTION,
) -> DataFrame:
    """Label each (customer, product) pair with the customer's community, as ``group``.

    Each product starts in its own community. Customers and products then alternately move to the community with the
    highest modularity gain: their purchase count in it minus the count expected by chance. This prevents high-degree
    nodes such as bestsellers and resellers from dominating.
    """
    num_edges = purchases.count()

    def propagate_labels(edges: DataFrame, node_col: str) -> DataFrame:
        edges = scratch_table(edges)
        sizes = edges.groupBy("group").agg(count("*").alias("group_size"))
        degrees = edges.groupBy(node_col).agg(count("*").alias("total"))
        votes = join_lookup(
            join_lookup(edges.groupBy(node_col, "group").count(), sizes, ["group"]),
            degrees,
            [node_col],
        )
        gain = col("count") - resolution * col("total") * col("group_size") / num_edges
        # A fixed per-community offset spanning half a vote breaks near-ties consistently, which speeds up convergence.
        tie_breaker = xxhash64("group") / float(2**65)
        assignments = votes.groupBy(node_col).agg(
            max_by("group", struct(gain + tie_breaker, "group")).alias("group")
        )
        return join_lookup(edges.drop("group"), assignments, [node_col], "inner")

    labelled_edges = propagate_labels(
        purchases.select(*_CUSTOMER_PRODUCT_KEY, col("product_id").alias("group")),
        "customer_id",
    )
    for _ in range(num_iterations - 1):
        labelled_edges = propagate_labels(
            propagate_labels(labelled_edges, "product_id"), "customer_id"
        )
    return scratch_table(labelled_edges)


def recommend_by_community(labelled_purchases: DataFrame, length: int) -> DataFrame:
    """Recommend each customer's top unpurchased products, using the buyer count in their ``group`` as the ``score``.

    For a customer with n purchased products, only the community's top n + ``length`` need to be considered. Candidate
    ranks are exploded in blocks, so those of a high-volume customer such as a reseller can be spread across tasks.
    """
    buyer_counts = labelled_purchases.groupBy("group", "product_id").agg(
        count("*").cast("double").alias("score")
    )
    ranking = with_global_row_number(
        buyer_counts, ["group", desc("score"), "product_id"], "rank"
    )
    rank_ranges = ranking.groupBy("group").agg(
        F.min("rank").alias("best"), F.max("rank").alias("worst")
    )
    block_start = col("first")
    last_rank = least(col("best") + col("count") + length - 1, "worst")
    candidates = (
        join_lookup(
            labelled_purchases.groupBy("customer_id", "group").count(),
            rank_ranges,
            ["group"],
            "inner",
        )
        .withColumn(
            "first", explode(sequence("best", last_rank, lit(_RANKS_PER_BLOCK)))
        )
        .hint("rebalance")
        .select(
            "customer_id",
            explode(
                sequence(
                    block_start, least(block_start + _RANKS_PER_BLOCK - 1, last_rank)
                )
            ).alias("rank"),
        )
        .join(ranking, "rank")
        .select(*_CUSTOMER_PRODUCT_KEY, "score")
    )
    return _top_n_per_customer(
        candidates.join(labelled_purchases, _CUSTOMER_PRODUCT_KEY, "left_anti"), length
    )


def recommend_by_popularity(purchases: DataFrame, length: int) -> DataFrame:
    """Recommend each customer's top unpurchased products by overall buyer count."""
    return recommend_by_community(
        scratch_table(purchases.select(*_CUSTOMER_PRODUCT_KEY, lit(0).alias("group"))),
        length,
    )


def backfill_with_popular(
    community_recs: DataFrame, popular_recs: DataFrame, length: int
) -> DataFrame:
    """Pad short community recommendation lists with popular products, which get negative scores so they rank last."""
    fallback = popular_recs.select(
        *_CUSTOMER_PRODUCT_KEY, (-col("list_position")).cast("double").alias("score")
    )
    candidates = community_recs.select(*_CUSTOMER_PRODUCT_KEY, "score").union(fallback)
    return _top_n_per_customer(
        candidates.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(F.max("score").alias("score")),
        length,
    )


def count_hits(recs: DataFrame, holdout: DataFrame) -> int:
    """Count the customers with at least one recommended product among their holdout purchases."""
    return (
        recs.join(holdout, _CUSTOMER_PRODUCT_KEY, "left_semi")
        .select("customer_id")
        .distinct()
        .count()
    )


def product_recommendations(
    spark: SparkSession, location: str, cutoff: date = HALF_YEAR_START, length: int = 10
) -> DataFrame:
    """Recommend new products to customers who bought before ``cutoff``, and log holdout hits against a popularity baseline."""
    purchases = scratch_table(
        get_first_purchases(
            order_lines(open_shop(spark, location).purchases(["product_id"]))
        )
    )
    train = purchases.filter(col("bought_on") < cutoff)
    holdout = purchases.filter(col("bought_on") >= cutoff)
    labelled_purchases, popular_recs = run_concurrently(
        spark,
        [
            lambda: detect_buyer_communities(train),
            lambda: scratch_table(recommend_by_popularity(train, length)),
        ],
    )
    recs = scratch_table(
        backfill_with_popular(
            recommend_by_community(labelled_purchases, length), popular_recs, length
        )
    )
    hits = run_concurrently(
        spark,
        [lambda: count_hits(recs, holdout), lambda: count_hits(popular_recs, holdout)],
    )
    logger.info(
        "Recommendations hit for %d customers, the popularity ranking for %d", *hits
    )
    return recs


def _top_n_per_customer(candidates: DataFrame, length: int) -> DataFrame:
    ranked = top_n_per_key(
        candidates,
        ["customer_id"],
        [desc("score"), "product_id"],
        length,
        "list_position",
    )
    return ranked.select("customer_id", "list_position", "product_id", "score")
