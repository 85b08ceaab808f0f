"""Aggregation, ratio and bucketing helpers shared across reports."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from tillhouse.functions.convert import as_column, to_decimal


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def cast_money_total(amount: Column | str) -> Column:
    """Cast to decimal(20,2), the type used for monetary totals."""
    return to_decimal(amount, 20, 2)


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts, treating nulls as 0."""
    return cast_money_total(sum_or_zero(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding, returning null when ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def share_of_group_total(count_column: str, *group_columns: str) -> Column:
    """Return each row's share of its group total. Intended for aggregated data with few rows per group."""
    return safe_divide(
        count_column, F.sum(count_column).over(Window.partitionBy(*group_columns))
    )


def bucketize(
    value: Column | str, upper_bounds: Mapping[str, float], default: str
) -> Column:
    """Return the first label whose upper bound exceeds ``value``, or ``default`` if none does or ``value`` is null."""
    value = as_column(value)
    return coalesce(
        *[when(value < bound, label) for label, bound in upper_bounds.items()],
        lit(default),
    )


def map_lookup(key_column: Column | str, mapping: Mapping[str, Any]) -> Column:
    """Look up a key in a small static mapping without a join. Missing keys return null."""
    key_column = as_column(key_column)
    return coalesce(
        *[when(key_column == key, lit(value)) for key, value in mapping.items()]
    )
