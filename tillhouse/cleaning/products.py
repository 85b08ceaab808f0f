"""Cleaning rules for products."""

from __future__ import annotations

from datetime import date
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    get,
    least,
    month,
    split,
    trim,
    try_divide,
    when,
    year,
)

from tillhouse.functions.convert import (
    flag,
    null_if_negative,
    null_if_out_of_range,
    parse_decimal,
    parse_time,
    to_decimal,
    zero_if_negative,
)
from tillhouse.functions.dates import days_since
from tillhouse.functions.measures import bucketize
from tillhouse.functions.text import lower_label, proper_name, normalize_code

# Price and weight (kg) buckets, each mapped to its exclusive upper bound.
PRICE_CLASSES = {"budget": 25, "mid-range": 100, "premium": 500}
TOP_PRICE_CLASS = "luxury"
WEIGHT_CLASSES = {"light": 1, "medium": 5, "heavy": 15}
TOP_WEIGHT_CLASS = "very_heavy"

# Thresholds for the product flags.
LOW_STOCK_THRESHOLD = 10
LOW_RATING_THRESHOLD = 2.5
STALE_AFTER_DAYS = 180

DIMENSION_COLUMNS = ("length_cm", "width_cm", "height_cm")


def clean_product_rows(raw: DataFrame, today: date) -> DataFrame:
    """Normalize text fields, recompute out-of-range margins, and add profit, package dimensions and flags."""
    return reduce(DataFrame.withColumns, _build_column_stages(today), raw)


def product_ages(today: date) -> dict[str, Column]:
    """Return expressions for the product columns that depend on ``today``."""
    return {
        "product_age_days": days_since("created_at", today),
        "days_since_update": days_since("last_updated", today),
        "old_product_flag": flag(days_since("last_updated", today) > STALE_AFTER_DAYS),
    }


@lru_cache
def _build_column_stages(today: date) -> tuple[dict[str, Column], ...]:
    typed_columns = {
        **{
            name: proper_name(name)
            for name in ("product_name", "brand", "supplier_name")
        },
        **{
            name: lower_label(name)
            for name in ("category", "subcategory", "color", "material")
        },
        **{name: to_decimal(name) for name in ("price", "cost_price")},
        **{name: parse_time(name) for name in ("created_at", "last_updated")},
        "supplier_country": normalize_code("supplier_country"),
        "description": trim("description"),
        "margin": to_decimal("margin", 8, 4),
        "weight": to_decimal("weight", 8, 3),
        "product_rating": to_decimal(
            null_if_out_of_range(to_decimal("product_rating", 3, 2), 0, 5), 3, 1
        ),
        "review_count": zero_if_negative("review_count", "bigint"),
        "dimensions_parsed": split("dimensions", "x"),
    }
    derived_columns = {
        "full_category": concat_ws(" > ", "category", "subcategory"),
        "profit_per_unit": to_decimal(col("price") - col("cost_price")),
        "price_category": bucketize("price", PRICE_CLASSES, TOP_PRICE_CLASS),
        "weight_category": bucketize("weight", WEIGHT_CLASSES, TOP_WEIGHT_CLASS),
        "weight": to_decimal(null_if_negative("weight"), 8, 2),
        **{
            name: parse_decimal(get("dimensions_parsed", index), 8, 2)
            for index, name in enumerate(DIMENSION_COLUMNS)
        },
        **product_ages(today),
        "creation_year": year("created_at"),
        "creation_month": month("created_at"),
    }
    length, width, height = map(col, DIMENSION_COLUMNS)
    margin = col("margin")
    corrected_margin = when(
        (margin <= 0) | (margin > 1), try_divide("profit_per_unit", "price")
    ).otherwise(margin)
    has_three_dimensions = flag(
        array_size("dimensions_parsed") == len(DIMENSION_COLUMNS)
    )
    metric_and_flag_columns = {
        "total_profit_potential": to_decimal(
            col("profit_per_unit") * col("inventory_level"), 14
        ),
        "margin": to_decimal(corrected_margin, 14),
        "volume_cm3": to_decimal(F.round(length * width * height, 2), 12, 3),
        "dimensions_ratio": to_decimal(F.round(try_divide(length, height), 2), 8, 4),
        "invalid_dimensions_flag": ~has_three_dimensions
        | flag(least(length, width, height) <= 0),
        "low_stock_flag": flag(col("inventory_level") < LOW_STOCK_THRESHOLD),
        "low_rating_flag": flag(col("product_rating") < LOW_RATING_THRESHOLD),
        "status_inconsistency_flag": flag(col("is_discontinued") & col("is_active")),
    }
    return typed_columns, derived_columns, metric_and_flag_columns
