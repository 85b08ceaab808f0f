"""Cleaning rules for orders and their nested items."""

from __future__ import annotations

from datetime import date
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    datediff,
    isnull,
    lit,
    month,
    year,
)
from pyspark.sql.types import ArrayType, DecimalType, StructField, StructType

from tillhouse.functions.convert import (
    flag,
    null_if_negative,
    null_if_out_of_range,
    parse_date,
    parse_time,
    to_decimal,
    zero_if_negative,
)
from tillhouse.functions.dates import days_since
from tillhouse.functions.measures import cast_money_total
from tillhouse.functions.text import lower_label, proper_name
from tillhouse.sources.entities import ORDER_ITEM_SCHEMA

# Thresholds for the order flags.
HIGH_DISCOUNT_THRESHOLD = 0.5
LONG_FULFILLMENT_DAYS = 14
LONG_DELIVERY_DAYS = 30

CATEGORICAL_COLUMNS = (
    "customer_segment",
    "order_status",
    "payment_status",
    "payment_method",
    "shipping_method",
)
TOTAL_COLUMNS = ("subtotal", "total_amount")
CHARGE_COLUMNS = ("shipping_cost", "discount_amount", "tax_amount")
RATE_COLUMNS = ("discount_percentage", "tax_rate")
ITEM_DECIMAL_FIELDS = ("unit_price", "discount_percentage", "line_total")


def clean_order_rows(raw: DataFrame, today: date) -> DataFrame:
    """Cast dates and amounts, replace invalid values with null or zero, and add lead times and flags.

    ``order_items`` may be pruned to the fields the caller needs; only the fields present are cast.
    """
    item_fields = tuple(raw.schema["order_items"].dataType.elementType.names)
    return reduce(DataFrame.withColumns, _build_column_stages(today, item_fields), raw)


def order_ages(today: date) -> dict[str, Column]:
    """Return expressions for the order columns that depend on ``today``."""
    return {"order_age_days": days_since("order_date", today)}


def _cast_order_items(item_fields: tuple[str, ...]) -> Column:
    decimal_type = DecimalType(10, 2)
    fields = [
        (
            StructField(name, decimal_type)
            if name in ITEM_DECIMAL_FIELDS
            else ORDER_ITEM_SCHEMA[name]
        )
        for name in item_fields
    ]
    return col("order_items").try_cast(ArrayType(StructType(fields)))


def _sum_line_totals() -> Column:
    def add_line_total(acc: Column, line_total: Column) -> Column:
        return cast_money_total(coalesce(acc + line_total, acc, line_total))

    return aggregate(
        "order_items.line_total", cast_money_total(lit(None)), add_line_total
    )


@lru_cache
def _build_column_stages(
    today: date, item_fields: tuple[str, ...]
) -> tuple[dict[str, Column], ...]:
    typed_columns = {
        **{name: lower_label(name) for name in CATEGORICAL_COLUMNS},
        **{name: proper_name(name) for name in ("delivery_city", "delivery_country")},
        **{
            name: parse_date(name)
            for name in ("order_date", "fulfillment_date", "delivery_date")
        },
        **{name: parse_time(name) for name in ("created_at", "updated_at")},
        **{
            name: to_decimal(name)
            for name in TOTAL_COLUMNS + CHARGE_COLUMNS + RATE_COLUMNS
        },
        "order_items": _cast_order_items(item_fields),
        "item_count": array_size("order_items"),
    }
    derived_columns = {
        **{name: null_if_negative(name) for name in TOTAL_COLUMNS},
        **{name: zero_if_negative(name) for name in CHARGE_COLUMNS},
        **{name: null_if_out_of_range(name, 0, 1) for name in RATE_COLUMNS},
        **({"items_total": _sum_line_totals()} if "line_total" in item_fields else {}),
        **order_ages(today),
        "fulfillment_time_days": datediff("fulfillment_date", "order_date"),
        "delivery_time_days": datediff("delivery_date", "fulfillment_date"),
        "order_year": year("order_date"),
        "order_month": month("order_date"),
    }
    status = col("order_status")
    is_paid = col("payment_status") == "paid"
    is_completed = status == "completed"
    is_cancelled = status == "cancelled"
    flag_columns = {
        "high_discount_flag": flag(
            col("discount_percentage") > HIGH_DISCOUNT_THRESHOLD
        ),
        "missing_fulfillment_flag": isnull("fulfillment_date"),
        "missing_delivery_flag": isnull("delivery_date"),
        "long_fulfillment_flag": flag(
            col("fulfillment_time_days") > LONG_FULFILLMENT_DAYS
        ),
        "long_delivery_flag": flag(col("delivery_time_days") > LONG_DELIVERY_DAYS),
        "cancelled_with_shipping_flag": flag(is_cancelled & (col("shipping_cost") > 0)),
        "status_inconsistency_flag": flag(
            (is_completed & ~is_paid) | (is_cancelled & is_paid)
        ),
    }
    return typed_columns, derived_columns, flag_columns
