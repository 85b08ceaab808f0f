"""Business rules for pricing, shipping, delivery SLAs, payment fees and fraud scoring.

All inputs must already be cleaned. All calculations use exact decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    format_string,
    greatest,
    least,
    lit,
    substring,
    try_multiply,
    upper,
    when,
)

from tillhouse.functions.convert import to_decimal
from tillhouse.functions.dates import off_weekend
from tillhouse.functions.measures import map_lookup

# Sales tax on an order's discounted subtotal.
TAX_RATE = Decimal("0.08")

# Minimum and maximum price per shipping method, and the minimum subtotal for free standard shipping.
SHIPPING_PRICE_RANGES = {
    "standard": (Decimal("10"), Decimal("25")),
    "express": (Decimal("25"), Decimal("55")),
    "overnight": (Decimal("37.50"), Decimal("75")),
    "pickup": (Decimal("0"), Decimal("0")),
}
FREE_SHIPPING_SUBTOTAL = 100

# SLAs in calendar days, from order to dispatch and from dispatch to delivery.
FULFILLMENT_DAYS = 2
DELIVERY_DAYS = {"standard": 7, "express": 3, "overnight": 1}

# Transaction fee per payment method, as a fraction of the amount.
FEE_RATES = {
    "credit_card": Decimal("0.029"),
    "debit_card": Decimal("0.015"),
    "paypal": Decimal("0.034"),
    "apple_pay": Decimal("0.026"),
    "google_pay": Decimal("0.026"),
}

# Additive fraud score components for payment method, customer segment, amount and retries.
METHOD_RISK = {
    "credit_card": Decimal("0.15"),
    "debit_card": Decimal("0.10"),
    "paypal": Decimal("0.05"),
    "apple_pay": Decimal("0.05"),
    "google_pay": Decimal("0.05"),
}
SEGMENT_RISK = {"premium": Decimal("-0.05"), "occasional": Decimal("0.05")}
AMOUNT_RISK_TIERS = {1000: Decimal("0.20"), 500: Decimal("0.10"), 200: Decimal("0.05")}
RETRY_RISK = Decimal("0.05")

# SKU format: length of the category prefix, and minimum width of the zero-padded product ID.
SKU_LETTERS = 3
SKU_DIGITS = 8

# Maximum absolute difference at which stored and recomputed amounts still match.
ROUNDING_TOLERANCE = Decimal("0.01")


def amounts_match(actual: Column, expected: Column) -> Column:
    """Return whether two amounts are equal within the rounding tolerance, or null if either is null."""
    return F.abs(actual - expected) <= ROUNDING_TOLERANCE


def line_price(item: Column) -> Column:
    """Compute the unrounded price of an order item: unit price times quantity, less the discount."""
    return try_multiply(
        item["unit_price"] * item["quantity"], 1 - item["discount_percentage"]
    )


def shipping_price_range(method: Column, subtotal: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum allowed shipping cost. Both are null for an unknown method."""
    is_free = (method == "standard") & (subtotal >= FREE_SHIPPING_SUBTOTAL)
    min_price = map_lookup(
        method, {name: low for name, (low, _) in SHIPPING_PRICE_RANGES.items()}
    )
    max_price = map_lookup(
        method, {name: high for name, (_, high) in SHIPPING_PRICE_RANGES.items()}
    )
    return to_decimal(when(is_free, 0).otherwise(min_price)), to_decimal(
        when(is_free, 0).otherwise(max_price)
    )


def fulfillment_due(method: Column, order_date: Column) -> Column:
    """Return the fulfillment due date. Pickup orders are due on the order date, even on weekends."""
    return when(method == "pickup", order_date).otherwise(
        off_weekend(date_add(order_date, FULFILLMENT_DAYS))
    )


def delivery_due(method: Column, fulfillment_date: Column) -> Column:
    """Return the delivery due date, rolled forward to a business day. Null for methods with no delivery SLA."""
    return off_weekend(date_add(fulfillment_date, map_lookup(method, DELIVERY_DAYS)))


def fee_rate(method: Column) -> Column:
    """Return the fee rate for a payment method, or null for an unknown method."""
    return to_decimal(map_lookup(method, FEE_RATES), 6, 4)


def base_fraud_score(
    method: Column, segment: Column, amount: Column, is_retry: Column
) -> Column:
    """Compute a payment's rule-based fraud score. Null or unrecognized inputs contribute 0."""
    zero = lit(Decimal(0))
    amount_risk = coalesce(
        *[
            when(amount > threshold, risk)
            for threshold, risk in AMOUNT_RISK_TIERS.items()
        ],
        zero,
    )
    method_risk = coalesce(map_lookup(method, METHOD_RISK), zero)
    segment_risk = coalesce(map_lookup(segment, SEGMENT_RISK), zero)
    first_attempt_score = least(
        greatest(method_risk + segment_risk + amount_risk, zero), lit(1)
    )
    return to_decimal(
        least(first_attempt_score + when(is_retry, RETRY_RISK).otherwise(zero), lit(1))
    )


def sku(category: Column, product_id: Column) -> Column:
    """Build a product's SKU from its category prefix and zero-padded ID. Long IDs are not truncated."""
    return concat(
        upper(substring(category, 1, SKU_LETTERS)),
        format_string(f"%0{SKU_DIGITS}d", product_id),
    )
