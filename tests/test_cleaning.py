"""Tests for cleaning rules that depend on evaluation order or null handling."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_dicts, create_raw_df, record
from tillhouse.cleaning import clean_rows
from tillhouse.quality.flags import QUALITY_FLAGS
from tillhouse.sources.entities import CUSTOMERS, ENTITIES, ORDERS, PAYMENTS, PRODUCTS

CASES = {
    "joined text skips nulls only": (
        CUSTOMERS,
        {"first_name": " ", "last_name": "LIND"},
        {"name": " Lind", "full_address": ""},
    ),
    "domain is the second piece": (
        CUSTOMERS,
        {"email": " A@B@C "},
        {"email": "a@b@c", "email_domain": "b"},
    ),
    "age is floored": (
        CUSTOMERS,
        {"date_of_birth": "2025-01-02"},
        {"customer_age": -1},
    ),
    "a year without login is not inactive yet": (
        CUSTOMERS,
        {"last_login_date": "2024-01-02"},
        {"days_since_last_login": 365, "inactive_customer": False},
    ),
    "negative spending is unknown": (
        CUSTOMERS,
        {"total_spent": -5.0, "total_orders": 2},
        {"total_spent": None, "avg_spent_per_order": None},
    ),
    "unknown price and weight fall into the top class": (
        PRODUCTS,
        {},
        {
            "price_category": "luxury",
            "weight_category": "very_heavy",
            "invalid_dimensions_flag": True,
        },
    ),
    "impossible margin is recomputed": (
        PRODUCTS,
        {"price": 8.0, "cost_price": 7.0, "margin": 1.2},
        {"margin": Decimal("0.13")},
    ),
    "weight is classed before it is discarded": (
        PRODUCTS,
        {"weight": -2.0},
        {"weight": None, "weight_category": "light"},
    ),
    "flat package has no ratio": (
        PRODUCTS,
        {"dimensions": "2x3x0"},
        {"volume_cm3": 0, "dimensions_ratio": None, "invalid_dimensions_flag": True},
    ),
    "rating is rounded before it is judged": (
        PRODUCTS,
        {"product_rating": 2.445},
        {"product_rating": Decimal("2.5"), "low_rating_flag": False},
    ),
    "impossible discount is not a high one": (
        ORDERS,
        {"discount_percentage": 1.5},
        {"discount_percentage": None, "high_discount_flag": False},
    ),
    "negative charges are zero and negative totals unknown": (
        ORDERS,
        {"order_status": "cancelled", "shipping_cost": -3.0, "total_amount": -3.0},
        {
            "shipping_cost": 0,
            "total_amount": None,
            "cancelled_with_shipping_flag": False,
        },
    ),
    "items keep their signs": (
        ORDERS,
        {"order_items": [{"line_total": 5.005}, None, {"line_total": -1.0}]},
        {"item_count": 3, "items_total": Decimal("4.01")},
    ),
    "risk is judged before the score is discarded": (
        PAYMENTS,
        {"fraud_score": 1.5},
        {"fraud_score": None, "fraud_risk_level": "high"},
    ),
    "negative net amount is flagged before it is discarded": (
        PAYMENTS,
        {"net_amount": -0.005},
        {
            "net_amount": None,
            "negative_net_amount_flag": True,
            "fraud_risk_level": "minimal",
        },
    ),
    "a payment time needs both parts": (
        PAYMENTS,
        {"payment_date": "2024-05-01"},
        {"payment_timestamp": None},
    ),
}


def clean_record(spark, entity, **fields):
    raw_df = create_raw_df(
        spark, entity, [record(entity, 1, "2024-05-01 12:00:00", **fields)]
    )
    return collect_dicts(clean_rows(raw_df, entity, date(2025, 1, 1)))[0]


@pytest.mark.parametrize(("entity", "fields", "expected"), CASES.values(), ids=CASES)
def test_cleaning_rule(spark, entity, fields, expected):
    row = clean_record(spark, entity, **fields)
    assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_null_record_preserves_columns_and_has_non_null_flags(spark, entity):
    row = clean_record(spark, entity)
    assert set(entity.schema.names) <= set(row)
    assert all(isinstance(row[name], bool) for name in QUALITY_FLAGS[entity])
