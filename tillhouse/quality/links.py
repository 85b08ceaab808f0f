"""Referential integrity checks. Unresolved foreign keys account for every row that a fact load drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillhouse.operators.joins import join_lookup
from tillhouse.operators.records import union_all
from tillhouse.plans.shop import open_shop
from tillhouse.plans.star import order_lines
from tillhouse.sources.entities import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS


def find_referential_violations(
    link_name: str,
    source_df: DataFrame,
    source_id_col: str,
    target_df: DataFrame,
    foreign_key: str,
) -> DataFrame:
    """Return the source rows whose ``foreign_key`` is null or unknown, or that predate the target's first version.

    ``target_df`` must have one row per id. The timing check only applies if it has a ``first_created_at`` column.
    """
    reason = when(col(foreign_key).isNull(), "null_key").when(
        col("_known").isNull(), "unknown_key"
    )
    if "first_created_at" in target_df.columns:
        reason = reason.when(
            col("created_at") < col("first_created_at"), "before_first_version"
        )
    return (
        join_lookup(source_df, target_df.withColumn("_known", lit(True)), [foreign_key])
        .select(
            lit(link_name).alias("link_name"),
            col(source_id_col).alias("source_id"),
            "line_no" if "line_no" in source_df.columns else lit(0).alias("line_no"),
            col(foreign_key).alias("target_id"),
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )


def referential_integrity(spark: SparkSession, location: str) -> DataFrame:
    """Return the current orders, order lines and payments with an unresolved customer, product or order reference."""
    shop = open_shop(spark, location)
    orders_df = shop.latest(ORDERS, item_fields=["product_id"])
    payments_df = shop.latest(PAYMENTS)
    customers_df = shop.first_versions(CUSTOMERS)
    products_df = shop.first_versions(PRODUCTS)
    order_ids_df = shop.rows(ORDERS).select("order_id").distinct()
    return union_all(
        [
            find_referential_violations(
                "order_customer", orders_df, "order_id", customers_df, "customer_id"
            ),
            find_referential_violations(
                "payment_customer",
                payments_df,
                "payment_id",
                customers_df,
                "customer_id",
            ),
            find_referential_violations(
                "item_product",
                order_lines(orders_df),
                "order_id",
                products_df,
                "product_id",
            ),
            find_referential_violations(
                "payment_order", payments_df, "payment_id", order_ids_df, "order_id"
            ),
        ]
    )
