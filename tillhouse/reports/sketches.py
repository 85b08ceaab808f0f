"""Approximate aggregates from bounded-size sketches, which are combined map-side regardless of group size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
)

from tillhouse.plans.shop import open_shop
from tillhouse.plans.star import order_lines
from tillhouse.session import create_scratch_dir
from tillhouse.sources.entities import ORDERS, PAYMENTS
from tillhouse.sources.table import Table

# 2^14 registers per buyer sketch give a standard error of 0.8% in at most 16 KB.
BUYER_HLL_PRECISION = 14

# The rank error of a quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# Counters per candidate best seller. The count error is at most 3.5 * total lines / total counters.
COUNTERS_PER_BEST_SELLER = 50


def build_monthly_buyer_sketches(orders_df: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer IDs per country and month."""
    return (
        orders_df.filter("order_date IS NOT NULL AND customer_id <> 0")
        .groupBy("delivery_country", "order_year", "order_month")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", BUYER_HLL_PRECISION).alias("buyers"),
        )
    )


def estimate_buyers_per_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct buyers per country by month, year and all time by merging the monthly sketches."""
    group_cols = ["delivery_country", "order_year", "order_month"]
    return sketches_df.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def estimate_amount_quantiles(
    payments_df: DataFrame, group_cols: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Return approximate percentiles of the payment amount, with one row per group and percentile level."""
    quantiles = percentile_approx(
        "order_amount", [level / 100 for level in levels], QUANTILE_ACCURACY
    )
    return (
        payments_df.filter(col("order_amount").isNotNull())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("payment_count"),
            map_from_arrays(lit(list(levels)), quantiles).alias("amounts"),
        )
        .select("*", explode("amounts").alias("percentile_level", "approx_amount"))
        .select(*group_cols, "percentile_level", "payment_count", "approx_amount")
    )


def find_heavy_hitter_products(lines_df: DataFrame, min_share: float) -> DataFrame:
    """Return every product with at least ``min_share`` of a year's order lines, and none below 80% of that share.

    The count error is under 10% of the threshold, so a cutoff at 90% satisfies both guarantees.
    """
    cutoff_share = 0.9 * min_share
    max_candidates = math.ceil(1 / (0.8 * min_share))
    top_k = expr(
        f"approx_top_k(product_id, {max_candidates}, {max_candidates * COUNTERS_PER_BEST_SELLER})"
    )
    return (
        lines_df.filter("order_year IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("order_year")
        .agg(count("*").alias("total_lines"), top_k.alias("frequent"))
        .select(
            "order_year",
            inline("frequent").alias("product_id", "approx_lines"),
            "total_lines",
        )
        .filter(col("approx_lines") >= cutoff_share * col("total_lines"))
    )


def approx_distinct_buyers(
    spark: SparkSession, location: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct buyers per country by month, year and all time.

    Pass ``sketch_dir`` to persist the sketches beyond the session. Sketches from a previous run are overwritten.
    """
    sketch_table = Table(
        spark, sketch_dir or create_scratch_dir(spark, "buyer_sketches"), ["order_year"]
    )
    sketch_table.overwrite(
        build_monthly_buyer_sketches(open_shop(spark, location).latest(ORDERS))
    )
    return estimate_buyers_per_period(sketch_table.read())


def approx_payment_quantiles(
    spark: SparkSession, location: str, levels: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of successful payment amounts per payment method and currency."""
    successful_df = (
        open_shop(spark, location).latest(PAYMENTS).filter("is_successful_payment")
    )
    return estimate_amount_quantiles(
        successful_df, ["payment_method", "currency_code"], levels
    )


def approx_best_sellers(
    spark: SparkSession, location: str, min_share: float = 0.005
) -> DataFrame:
    """Return the products with roughly ``min_share`` or more of a year's order lines, with estimated counts."""
    return find_heavy_hitter_products(
        order_lines(open_shop(spark, location).latest(ORDERS, ["product_id"])),
        min_share,
    )
