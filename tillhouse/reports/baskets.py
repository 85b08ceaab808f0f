"""Market basket analysis: product associations, frequent itemsets and co-purchase centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from tillhouse.functions.measures import safe_divide, sum_or_zero
from tillhouse.operators.baskets import (
    explode_basket_items,
    compute_cooccurrence_pagerank,
    find_frequent_itemsets,
    count_neighbours,
)
from tillhouse.operators.records import union_all
from tillhouse.plans.shop import open_shop
from tillhouse.session import scratch_table
from tillhouse.sources.entities import ORDERS


def compute_pair_associations(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    item_counts, pair_counts = find_frequent_itemsets(
        basket_items, min_baskets, max_size=2
    )
    (basket_count,) = (
        basket_items.select("basket", "copies")
        .distinct()
        .agg(sum_or_zero("copies"))
        .first()
    )
    lift_denominator = col("count_a").cast("double") * col("count_b")
    return (
        pair_counts.toDF("product_a", "product_b", "pair_count")
        .join(item_counts.toDF("product_a", "count_a"), "product_a")
        .join(item_counts.toDF("product_b", "count_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_count",
            "count_a",
            "count_b",
            safe_divide("pair_count", "count_a").alias("confidence_ab"),
            safe_divide("pair_count", "count_b").alias("confidence_ba"),
            safe_divide(
                col("pair_count") * float(basket_count), lift_denominator
            ).alias("lift"),
        )
    )


def find_bundle_candidates(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return itemsets of two to ``max_size`` products in at least ``min_baskets`` baskets, as comma-separated ids."""
    return union_all(
        itemsets.select(
            concat_ws(",", *itemsets.columns[:size]).alias("product_ids"),
            lit(size).alias("set_size"),
            "basket_count",
        )
        for size, itemsets in enumerate(
            find_frequent_itemsets(basket_items, min_baskets, max_size), start=1
        )
        if size > 1
    )


def products_bought_together(
    spark: SparkSession, location: str, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in current orders, with confidence and lift."""
    return compute_pair_associations(_load_order_baskets(spark, location), min_baskets)


def frequent_product_sets(
    spark: SparkSession, location: str, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Return the frequent itemsets in current orders as candidates for product bundles."""
    return find_bundle_candidates(
        _load_order_baskets(spark, location), min_baskets, max_size
    )


def product_copurchase_rank(
    spark: SparkSession, location: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each product's weighted PageRank and neighbour count in the co-purchase graph."""
    basket_items = _load_order_baskets(spark, location).filter("size > 1")
    ranks = count_neighbours(basket_items).join(
        compute_cooccurrence_pagerank(basket_items, steps, damping), "item"
    )
    return ranks.withColumnsRenamed({"item": "product_id", "score": "rank_score"})


def _load_order_baskets(spark: SparkSession, location: str) -> DataFrame:
    orders = open_shop(spark, location).latest(ORDERS, ["product_id"])
    return scratch_table(
        explode_basket_items(orders, "order_id", "order_items.product_id")
    )
