"""Strict parsing and casting of raw values. Malformed or overflowing values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# A cast alone would also accept "2023", "2023-1-5", a time zone offset or an exponent.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d{2}:\d{2}:\d{2}"
_NUMBER_PATTERN = r" *[+-]?(\d+(\.\d*)?|\.\d+) *"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp")


def parse_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Parse a signed decimal, ignoring surrounding spaces and rounding half up."""
    return _cast_if_matches(text, _NUMBER_PATTERN, f"decimal({precision},{scale})")


def to_decimal(number: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Cast to decimal (two places by default), rounding the base-10 representation half up: 0.145 becomes 0.15."""
    return as_column(number).try_cast(f"decimal({precision},{scale})")


def null_if_not_finite(number: Column | str) -> Column:
    """Replace NaN and infinite doubles with null."""
    return when(F.abs(number) < float("inf"), as_column(number))


def null_if_negative(number: Column | str) -> Column:
    """Replace negative values with null."""
    number = as_column(number)
    return when(number >= 0, number)


def zero_if_negative(number: Column | str, data_type: str = "decimal(10,2)") -> Column:
    """Clamp negative values to 0 without widening the type. Nulls are preserved."""
    number = as_column(number)
    return when(number < 0, lit(0).cast(data_type)).otherwise(number)


def null_if_out_of_range(
    number: Column | str, lower_bound: int, upper_bound: int
) -> Column:
    """Replace values outside the inclusive range ``[lower_bound, upper_bound]`` with null."""
    number = as_column(number)
    return when(number.between(lower_bound, upper_bound), number)


def flag(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return coalesce(condition, lit(False))
