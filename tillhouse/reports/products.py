"""Product reports: sellable stock, top sellers and days of inventory cover."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tillhouse.defaults import REPORTING_DATE
from tillhouse.functions.convert import to_decimal, zero_if_negative
from tillhouse.functions.measures import safe_divide, sum_money, sum_or_zero
from tillhouse.functions.text import lower_label
from tillhouse.operators.records import top_n_per_key
from tillhouse.plans.shop import open_shop
from tillhouse.plans.star import order_lines
from tillhouse.sources.entities import PRODUCTS


def summarize_sellable_stock(products: DataFrame) -> DataFrame:
    """Return each category's product count, plus the count, units and value of its active, in-stock products."""
    sellable_units = when(
        col("is_active") & (col("inventory_level") > 0), col("inventory_level")
    )
    return products.groupBy("category").agg(
        F.count("*").alias("product_count"),
        F.count(sellable_units).alias("sellable_count"),
        sum_or_zero(sellable_units).alias("stock_units"),
        to_decimal(sum_or_zero(sellable_units * col("price")), 24).alias("stock_value"),
    )


def rank_products_by_revenue(line_items: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` products by revenue per year and item category, breaking ties by lowest id."""
    totals = (
        line_items.filter(col("product_id").isNotNull())
        .groupBy("order_year", lower_label("category").alias("category"), "product_id")
        .agg(
            sum_money("line_total").alias("revenue"),
            sum_or_zero("quantity").alias("units"),
        )
    )
    ranked = top_n_per_key(
        totals,
        ["order_year", "category"],
        [desc("revenue"), "product_id"],
        top_n,
        "sales_rank",
    )
    return ranked.select(
        "order_year", "category", "sales_rank", "product_id", "revenue", "units"
    )


def compute_stock_cover(
    products: DataFrame, sales: DataFrame, today: date, lookback_days: int
) -> DataFrame:
    """Compute each active product's days of cover from its sales rate over the ``lookback_days`` before ``today``."""
    recent_sales = sales.filter(
        col("order_date").between(
            today - timedelta(lookback_days), today - timedelta(1)
        )
    )
    units_sold = (
        order_lines(recent_sales)
        .filter("quantity > 0")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    stock = zero_if_negative("inventory_level", "bigint").cast("double")
    return (
        products.filter("is_active")
        .join(units_sold, "product_id", "left")
        .select(
            "product_id",
            "category",
            "inventory_level",
            coalesce("units_sold", lit(0)).alias("units_sold"),
        )
        .withColumn("days_of_cover", safe_divide(stock * lookback_days, "units_sold"))
    )


def sellable_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the count, stock units and stock value of currently sellable products per category."""
    return summarize_sellable_stock(open_shop(spark, location).latest(PRODUCTS))


def top_products_per_category(
    spark: SparkSession, location: str, count: int = 10
) -> DataFrame:
    """Return the top products by revenue from completed orders in each category and year."""
    sales = open_shop(spark, location).completed_orders(
        ["product_id", "category", "quantity", "line_total"]
    )
    return rank_products_by_revenue(order_lines(sales), count)


def inventory_cover(
    spark: SparkSession, location: str, today: date = REPORTING_DATE, days: int = 90
) -> DataFrame:
    """Return how many days each active product's current stock will last at its recent sales rate."""
    shop = open_shop(spark, location)
    return compute_stock_cover(
        shop.latest(PRODUCTS),
        shop.completed_orders(["product_id", "quantity"]),
        today,
        days,
    )
