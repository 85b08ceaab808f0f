"""Sales reports over the star schema. Each fact row joins to the single dimension version that its key references."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    transform,
    when,
)

from tillhouse.functions.measures import cast_money_total, safe_divide, sum_money
from tillhouse.functions.text import lower_label
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.shop import open_shop
from tillhouse.plans.star import FACT_ORDERS
from tillhouse.sources.entities import CUSTOMERS, ORDERS, PRODUCTS

LINE_MEASURES = ("product_id", "quantity", "line_total")


def aggregate_sales_by_category(lines_df: DataFrame) -> DataFrame:
    """Aggregate order lines into line count, order count, units and revenue per ``category`` and ``subcategory``."""
    return lines_df.groupBy("category", "subcategory").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        cast_money_total(F.sum("line_total")).alias("total_revenue"),
    )


def aggregate_order_value_by_category(orders_df: DataFrame) -> DataFrame:
    """Return the count and total value of the orders containing each category. An order counts once per category."""
    categories = array_distinct(transform("order_items.category", lower_label))
    return (
        orders_df.select(explode(categories).alias("category"), "total_amount")
        .groupBy("category")
        .agg(
            count("*").alias("order_count"),
            cast_money_total(F.sum("total_amount")).alias("total_amount"),
        )
    )


def aggregate_margin_by_supplier(lines_df: DataFrame) -> DataFrame:
    """Return monthly revenue, cost and margin per ``supplier_name``, from lines with a quantity, total and cost."""
    line_cost = col("quantity") * col("cost_price")
    has_cost_and_total = line_cost.isNotNull() & col("line_total").isNotNull()
    return (
        lines_df.groupBy("order_year", "order_month", "supplier_name")
        .agg(
            count("*").alias("line_count"),
            count_if(has_cost_and_total).alias("costed_lines"),
            sum_money(when(has_cost_and_total, col("line_total"))).alias("revenue"),
            sum_money(when(has_cost_and_total, line_cost)).alias("goods_cost"),
        )
        .withColumn(
            "gross_margin", cast_money_total(col("revenue") - col("goods_cost"))
        )
        .withColumn("margin_rate", safe_divide("gross_margin", "revenue"))
    )


def build_sales_cube(orders_df: DataFrame, *dimensions: str) -> DataFrame:
    """Return order count, customer count and revenue for every subset of ``dimensions``.

    ``total_level`` is the grouping ID, which distinguishes subtotals from real nulls: one bit per rolled-up
    dimension, with the last dimension as the least significant bit. Orders are pre-aggregated per customer before
    the cube expands the rows.
    """
    customer_totals_df = orders_df.groupBy(*dimensions, "customer_id").agg(
        count("*").alias("orders"), F.sum("total_amount").alias("amount")
    )
    cube_df = customer_totals_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("orders").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        sum_money("amount").alias("revenue"),
    )
    return cube_df.select(
        "total_level", *dimensions, "order_count", "customer_count", "revenue"
    )


def customer_order_history(
    spark: SparkSession, location: str, since: date = date(2023, 1, 1)
) -> DataFrame:
    """Return order facts dated on or after ``since``, joined to each customer's current name."""
    shop = open_shop(spark, location)
    customer_names_df = shop.latest(CUSTOMERS).select(
        "customer_id", "first_name", "last_name"
    )
    orders_df = shop.fact(FACT_ORDERS).filter(col("order_date") >= since)
    return join_lookup(orders_df, customer_names_df, ["customer_id"], "inner").select(
        "order_id",
        "customer_id",
        "first_name",
        "last_name",
        "order_date",
        "total_amount",
        "order_status",
    )


def category_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return sales by product category as of the time of sale, for the orders in the order fact table."""
    shop = open_shop(spark, location)
    return aggregate_sales_by_category(
        shop.lines_of(shop.booked_orders(LINE_MEASURES), "category", "subcategory")
    )


def category_sales_restated(spark: SparkSession, location: str) -> DataFrame:
    """Return the same sales as :func:`category_sales`, grouped by each product's current category."""
    shop = open_shop(spark, location)
    products_df = shop.latest(PRODUCTS).select("product_id", "category", "subcategory")
    lines_df = shop.lines_of(shop.booked_orders(LINE_MEASURES)).select(
        "order_id", *LINE_MEASURES
    )
    return aggregate_sales_by_category(
        join_lookup(lines_df, products_df, ["product_id"], "inner")
    )


def category_order_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return the total value of the orders containing each category, using the latest version of each order."""
    return aggregate_order_value_by_category(
        open_shop(spark, location).latest(ORDERS, ["category"])
    )


def gross_margin_as_sold(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly gross margin per supplier for completed orders, using the cost as of the time of sale."""
    shop = open_shop(spark, location)
    completed_df = shop.latest(ORDERS, LINE_MEASURES).filter(
        "order_status = 'completed'"
    )
    return aggregate_margin_by_supplier(
        shop.lines_of(completed_df, "supplier_name", "cost_price")
    )


def sales_subtotals(spark: SparkSession, location: str) -> DataFrame:
    """Return completed sales by year and by the customer's country and segment at order time, with all subtotals."""
    orders_df = open_shop(spark, location).fact(
        FACT_ORDERS, "country_code", "customer_segment"
    )
    sales_df = orders_df.filter("order_status = 'completed'").withColumn(
        "customer_segment", lower_label("customer_segment")
    )
    return build_sales_cube(sales_df, "order_year", "country_code", "customer_segment")
