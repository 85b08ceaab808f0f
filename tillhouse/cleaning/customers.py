"""Cleaning rules for customers."""

from __future__ import annotations

from datetime import date
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    get,
    month,
    sha2,
    split,
    try_divide,
    when,
    year,
)

from tillhouse.functions.convert import (
    flag,
    null_if_negative,
    parse_date,
    parse_time,
    to_decimal,
)
from tillhouse.functions.dates import days_since
from tillhouse.functions.text import digits, lower_label, proper_name, normalize_code

DAYS_PER_YEAR = 365
INACTIVE_AFTER_DAYS = 365


def clean_customer_rows(raw: DataFrame, today: date) -> DataFrame:
    """Normalize names and contact details, and add ages, average spend and an address hash for change detection."""
    return reduce(DataFrame.withColumns, _build_column_stages(today), raw)


def customer_ages(today: date) -> dict[str, Column]:
    """Return expressions for the customer columns that depend on ``today``."""
    return {
        "customer_age": floor(days_since("date_of_birth", today) / DAYS_PER_YEAR).cast(
            "int"
        ),
        "customer_tenure_days": days_since("registration_date", today),
        "days_since_update": days_since("updated_at", today),
        "days_since_last_login": days_since("last_login_date", today),
        "inactive_customer": flag(
            days_since("last_login_date", today) > INACTIVE_AFTER_DAYS
        ),
    }


@lru_cache
def _build_column_stages(today: date) -> tuple[dict[str, Column], ...]:
    typed_columns = {
        **{
            name: proper_name(name)
            for name in ("first_name", "last_name", "city", "country")
        },
        **{
            name: parse_date(name)
            for name in ("date_of_birth", "registration_date", "last_login_date")
        },
        **{name: parse_time(name) for name in ("created_at", "updated_at")},
        "email": lower_label("email"),
        "country_code": normalize_code("country_code"),
        "phone_clean": digits("phone"),
        "total_spent": null_if_negative(to_decimal("total_spent", 12)),
    }
    spent_per_order = when(
        col("total_orders") > 0, try_divide("total_spent", "total_orders")
    )
    derived_columns = {
        "name": concat_ws(" ", "first_name", "last_name"),
        "email_domain": get(split("email", "@"), 1),
        "full_address": concat_ws(", ", "address", "city", "country"),
        **customer_ages(today),
        "avg_spent_per_order": to_decimal(spent_per_order),
        "creation_year": year("created_at"),
        "creation_month": month("created_at"),
    }
    return typed_columns, derived_columns, {"row_hash": sha2("full_address", 256)}
