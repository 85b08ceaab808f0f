"""Order audits: total reconciliation, shipping costs, and fulfillment and delivery deadlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, datediff, isnull, lit, when

from tillhouse.audits.verdicts import verdict
from tillhouse.functions import shop_rules
from tillhouse.functions.convert import zero_if_negative
from tillhouse.functions.measures import cast_money_total
from tillhouse.functions.shop_rules import amounts_match
from tillhouse.plans.shop import open_shop
from tillhouse.sources.entities import ORDERS


def audit_totals(orders_df: DataFrame) -> DataFrame:
    """Reconcile each cleaned order's amounts with its line items. Only the final amounts are rounded."""

    def is_mispriced(item: Column) -> Column:
        return ~amounts_match(item["line_total"], shop_rules.line_price(item))

    subtotal = coalesce("items_total", lit(0))
    discount = subtotal * col("discount_percentage")
    tax = (subtotal - discount) * shop_rules.TAX_RATE
    expected_amounts = {
        "expected_subtotal": ("subtotal", subtotal),
        "expected_discount": ("discount_amount", discount),
        "expected_tax": ("tax_amount", tax),
        "expected_total": (
            "total_amount",
            subtotal - discount + col("shipping_cost") + tax,
        ),
    }
    checks = [
        amounts_match(col(stored_col), col(name))
        for name, (stored_col, _) in expected_amounts.items()
    ]
    return (
        orders_df.withColumn(
            "bad_lines",
            coalesce(array_size(F.filter("order_items", is_mispriced)), lit(0)),
        )
        .withColumns(
            {
                name: cast_money_total(unrounded)
                for name, (_, unrounded) in expected_amounts.items()
            }
        )
        .select(
            "order_id",
            "bad_lines",
            *expected_amounts,
            "total_amount",
            verdict(col("bad_lines") == 0, *checks),
        )
    )


def audit_shipping_costs(orders_df: DataFrame) -> DataFrame:
    """Return cleaned orders with an unknown shipping method or a missing or out-of-range shipping cost."""
    min_cost, max_cost = shop_rules.shipping_price_range(
        col("shipping_method"), col("subtotal")
    )
    cost = col("shipping_cost")
    finding = (
        when(isnull("min_cost"), "unknown_method")
        .when(cost.isNull(), "missing_cost")
        .when(cost > col("max_cost"), "overcharged")
        .when(cost < col("min_cost"), "undercharged")
    )
    return (
        orders_df.select("order_id", "shipping_method", "subtotal", cost)
        .withColumns({"min_cost": min_cost, "max_cost": max_cost})
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def audit_deadlines(orders_df: DataFrame) -> DataFrame:
    """Compute due dates and days late for cleaned orders with an order date and a known shipping method."""
    method = col("shipping_method")
    due_dates = {
        "fulfillment_due": shop_rules.fulfillment_due(method, col("order_date")),
        "delivery_due": shop_rules.delivery_due(method, col("fulfillment_date")),
    }
    days_late = [
        zero_if_negative(datediff(f"{step}_date", f"{step}_due"), "int").alias(
            f"{step}_days_late"
        )
        for step in ("fulfillment", "delivery")
    ]
    return (
        orders_df.filter(
            col("order_date").isNotNull()
            & method.isin(*shop_rules.SHIPPING_PRICE_RANGES)
        )
        .withColumns(due_dates)
        .select("order_id", method, *due_dates, *days_late)
    )


def order_totals_reconcile(spark: SparkSession, location: str) -> DataFrame:
    """Check that each current order's line items, subtotal, discount, tax and total reconcile."""
    item_fields = ("unit_price", "quantity", "discount_percentage", "line_total")
    return audit_totals(open_shop(spark, location).latest(ORDERS, item_fields))


def shipping_cost_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return current orders that violate the free shipping rule or their shipping method's price range."""
    return audit_shipping_costs(open_shop(spark, location).latest(ORDERS))


def delivery_promise_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return each current order's weekend-adjusted fulfillment and delivery deadlines and days late."""
    return audit_deadlines(open_shop(spark, location).latest(ORDERS))
