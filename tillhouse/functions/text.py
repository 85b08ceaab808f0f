"""Text normalization helpers. Trimming and word splitting apply to spaces only, not other whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
    upper,
)


def lower_label(text: Column | str) -> Column:
    """Trim and lowercase a status, method, category or email address."""
    return lower(trim(text))


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a code, such as a country or currency code."""
    return upper(trim(text))


def proper_name(text: Column | str) -> Column:
    """Trim and title-case the name of a person, place or brand."""
    return initcap(trim(text))


def digits(text: Column | str) -> Column:
    """Keep only the digits 0-9, so that phone numbers can be compared regardless of formatting."""
    return regexp_replace(text, "[^0-9]", "")


def single_line(text: Column | str) -> Column:
    """Flatten a postal address to one line by replacing each newline with a comma and a space."""
    return replace(text, lit("\n"), lit(", "))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
