"""Validation rules for raw records. Values are checked as uploaded, before any trimming, rounding or parsing."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array_size, col

from tillhouse.functions.convert import null_if_not_finite, flag
from tillhouse.sources.entities import (
    CUSTOMERS,
    NUMBER,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TEXT,
    Entity,
)

# Required fields per entity.
REQUIRED_FIELDS = {
    CUSTOMERS: ("customer_id", "email", "country", "registration_date"),
    PRODUCTS: ("product_id", "product_name", "category", "price", "inventory_level"),
    ORDERS: ("order_id", "customer_id", "order_date", "total_amount"),
    PAYMENTS: (
        "payment_id",
        "order_id",
        "payment_method",
        "payment_status",
        "order_amount",
    ),
}

# The range of ids the shop assigns, and the minimum product price or order total.
LOWEST_ID, HIGHEST_ID = 1, 999_999_999
MIN_AMOUNT = 0.01


def is_missing(value: Column, entity: Entity, field: str) -> Column:
    """Return whether a field is null, an empty string or zero. Whitespace-only strings count as present."""
    data_type = entity.schema[field].dataType
    if data_type == TEXT:
        return ~flag(value != "")
    return ~flag((null_if_not_finite(value) if data_type == NUMBER else value) != 0)


def build_validation_rules(entity: Entity) -> dict[str, Column]:
    """Map each rule name to a non-null condition that is true when a raw record violates the rule."""
    rules = {
        f"missing_{field}": is_missing(col(field), entity, field)
        for field in REQUIRED_FIELDS[entity]
    }
    if entity is CUSTOMERS:
        rules["email_without_at"] = (col("email") != "") & ~col("email").contains("@")
    elif entity is PRODUCTS:
        rules["price_too_low"] = null_if_not_finite("price") < MIN_AMOUNT
        rules["negative_inventory"] = col("inventory_level") < 0
    elif entity is ORDERS:
        rules["amount_too_low"] = null_if_not_finite("total_amount") < MIN_AMOUNT
        rules["no_items"] = ~flag(array_size("order_items.product_id") > 0)
    elif entity is PAYMENTS:
        rules["amount_not_positive"] = null_if_not_finite("order_amount") <= 0
    rules["id_out_of_range"] = ~col(entity.id).between(LOWEST_ID, HIGHEST_ID)
    return {name: flag(condition) for name, condition in rules.items()}


def violates_any_rule(entity: Entity) -> Column:
    """Return whether a raw record violates at least one rule."""
    return reduce(or_, build_validation_rules(entity).values())
