"""Product audits: validate derived product fields and check order lines against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.measures import cast_money_total
from tillhouse.functions.shop_rules import amounts_match, sku
from tillhouse.operators.records import explode_rule_violations
from tillhouse.plans.shop import open_shop
from tillhouse.sources.entities import ORDERS, PRODUCTS


def audit_product_values(products_df: DataFrame) -> DataFrame:
    """Recompute and check each cleaned product's SKU, stock value and cost price. Null inputs give a null check."""
    price = col("price")
    expected_columns = {
        "expected_sku": sku(col("category"), col("product_id")),
        "stock_value": cast_money_total(price * col("inventory_level")),
        "expected_cost": cast_money_total(price * (1 - col("margin"))),
    }
    return products_df.withColumns(expected_columns).select(
        "product_id",
        *expected_columns,
        (col("sku") == col("expected_sku")).alias("sku_ok"),
        amounts_match(cast_money_total("total_value"), col("stock_value")).alias(
            "value_ok"
        ),
        amounts_match(col("cost_price"), col("expected_cost")).alias("cost_ok"),
    )


def audit_sold_lines(order_lines_df: DataFrame) -> DataFrame:
    """Check order lines against their joined product version and return one row per line and violated rule."""
    rules = {
        "other_price": ~amounts_match(col("unit_price"), col("price")),
        "not_on_sale": ~col("source_is_active"),
        "out_of_stock": col("inventory_level") <= 0,
    }
    return explode_rule_violations(order_lines_df, rules).select(
        "order_id",
        "line_no",
        "rule_name",
        "product_id",
        "unit_price",
        col("price").alias("catalog_price"),
    )


def product_value_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check that each current product's SKU, stock value and cost price are consistent with its other fields."""
    return audit_product_values(open_shop(spark, location).latest(PRODUCTS))


def item_catalog_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines whose product had a different price, was inactive or was out of stock at order time."""
    shop = open_shop(spark, location)
    orders_df = shop.latest(ORDERS, ["product_id", "unit_price"])
    return audit_sold_lines(
        shop.lines_of(orders_df, "price", "source_is_active", "inventory_level")
    )
