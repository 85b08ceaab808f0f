"""Cleaning rules for payments."""

from __future__ import annotations

from decimal import Decimal
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    datediff,
    isnull,
    lit,
    month,
    year,
)

from tillhouse.functions.convert import (
    flag,
    null_if_negative,
    null_if_out_of_range,
    parse_date,
    parse_time,
    to_decimal,
    zero_if_negative,
)
from tillhouse.functions.measures import bucketize
from tillhouse.functions.text import lower_label, normalize_code

# Fraud risk levels, each mapped to its exclusive upper bound on the fraud score.
RISK_LEVELS = {
    "minimal": Decimal("0.2"),
    "low": Decimal("0.5"),
    "medium": Decimal("0.8"),
}
TOP_RISK_LEVEL = "high"

LONG_CHARGEBACK_DAYS = 180

CATEGORICAL_COLUMNS = (
    "payment_method",
    "payment_status",
    "payment_gateway",
    "customer_segment",
    "chargeback_reason",
)
TOTAL_COLUMNS = ("order_amount", "net_amount")
CHARGE_COLUMNS = ("transaction_fee", "chargeback_amount")
RATE_COLUMNS = ("transaction_fee_rate", "fraud_score")


def clean_payment_rows(raw_df: DataFrame) -> DataFrame:
    """Cast dates and amounts, replace invalid values with null or zero, and add the timestamp, risk level and flags."""
    return reduce(DataFrame.withColumns, _build_column_stages(), raw_df)


@cache
def _build_column_stages() -> tuple[dict[str, Column], ...]:
    typed_columns = {
        **{name: lower_label(name) for name in CATEGORICAL_COLUMNS},
        **{
            name: normalize_code(name)
            for name in ("currency_code", "payment_reference")
        },
        **{name: parse_date(name) for name in ("payment_date", "chargeback_date")},
        **{name: parse_time(name) for name in ("created_at", "updated_at")},
        **{
            name: to_decimal(name)
            for name in TOTAL_COLUMNS + CHARGE_COLUMNS + RATE_COLUMNS
        },
        "payment_timestamp": parse_time(
            concat("payment_date", lit(" "), "payment_time")
        ),
    }
    # The risk level and the negative amount flag read their inputs before this stage nulls out invalid values.
    derived_columns = {
        **{name: null_if_negative(name) for name in TOTAL_COLUMNS},
        **{name: zero_if_negative(name) for name in CHARGE_COLUMNS},
        **{name: null_if_out_of_range(name, 0, 1) for name in RATE_COLUMNS},
        "fraud_risk_level": bucketize(
            coalesce("fraud_score", lit(0)), RISK_LEVELS, TOP_RISK_LEVEL
        ),
        "negative_net_amount_flag": flag(col("net_amount") < 0),
        "chargeback_time_days": datediff("chargeback_date", "payment_date"),
        "is_successful_payment": flag(col("payment_status") == "success"),
        "is_failed_payment": flag(col("payment_status") == "failed"),
        "is_pending_payment": flag(col("payment_status") == "pending"),
        "has_chargeback": flag(col("chargeback_amount") > 0),
        "payment_year": year("payment_date"),
        "payment_month": month("payment_date"),
    }
    has_chargeback = col("has_chargeback")
    flag_columns = {
        "missing_payment_date_flag": isnull("payment_date"),
        "missing_chargeback_date_flag": has_chargeback & isnull("chargeback_date"),
        "long_chargeback_time_flag": flag(
            col("chargeback_time_days") > LONG_CHARGEBACK_DAYS
        ),
        "status_inconsistency_flag": has_chargeback
        & (col("is_successful_payment") | col("is_failed_payment")),
    }
    return typed_columns, derived_columns, flag_columns
