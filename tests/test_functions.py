"""Boundary-value tests for column functions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import collect_dicts, create_df
from tillhouse.functions import shop_rules
from tillhouse.functions.convert import (
    parse_date,
    parse_decimal,
    parse_time,
    to_decimal,
)
from tillhouse.functions.dates import (
    ORDER_PEAK_MONTHS,
    REGISTRATION_PEAK_MONTHS,
    off_weekend,
    season,
)
from tillhouse.functions.text import digits, lower_label, proper_name, single_line


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each input in ``cases`` to its expected output."""

    def assert_cases(column_fn, input_types, cases):
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(input_types)
        )
        df = create_df(
            spark,
            schema,
            [case if isinstance(case, tuple) else (case,) for case in cases],
        )
        results = collect_dicts(
            df.select(column_fn(*map(col, df.columns)).alias("result"))
        )
        assert dict(zip(cases, (row["result"] for row in results))) == cases

    return assert_cases


def test_parse_date_requires_exact_format(check):
    invalid = [
        "2023-02-29",
        "0000-00-00",
        "2024-2-9",
        "2024",
        " 2024-02-29",
        "2024-02-29\n",
        "29.02.2024",
        "",
        None,
    ]
    check(
        parse_date,
        ["string"],
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parse_time_requires_exact_format(check):
    invalid = [
        "2024-03-31 24:00:00",
        "2024-03-31T02:30:00",
        "2024-03-31 02:30:00Z",
        "2024-03-31 02:30",
        "2024-03-31",
    ]
    check(
        parse_time,
        ["string"],
        {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30), **dict.fromkeys(invalid)},
    )


def test_to_decimal_rounds_doubles_half_up_using_their_decimal_representation(check):
    null_cases = dict.fromkeys([99999999.995, float("inf"), float("nan")])
    check(
        to_decimal,
        ["double"],
        {
            0.145: Decimal("0.15"),
            2.675: Decimal("2.68"),
            -0.005: Decimal("-0.01"),
            **null_cases,
        },
    )


def test_parse_decimal_rejects_units_and_exponents(check):
    cases = {
        " -4.005 ": Decimal("-4.01"),
        ".5": Decimal("0.5"),
        "4cm": None,
        "1e2": None,
        "1000000": None,
    }
    check(lambda text: parse_decimal(text, 8, 2), ["string"], cases)


def test_text_is_trimmed_and_split_on_spaces_only(check):
    check(lower_label, ["string"], {" PAID ": "paid", "Paid\t": "paid\t", " ": ""})
    check(
        proper_name,
        ["string"],
        {
            " o'NEIL-voss  jr": "O'neil-voss  Jr",
            "ÉMILE\tB": "Émile\tb",
            "İzmit": "İzmit",
        },
    )
    check(digits, ["string"], {"+999 (00) 12-3": "99900123", "n/a": "", "٣": ""})
    check(single_line, ["string"], {"1 Quay\nYard": "1 Quay, Yard"})


def test_weekend_dates_roll_forward_to_monday(check):
    friday, saturday, sunday, monday = (date(2024, 3, day) for day in (1, 2, 3, 4))
    check(
        off_weekend,
        ["date"],
        {friday: friday, saturday: monday, sunday: monday, monday: monday, None: None},
    )
    check(
        shop_rules.fulfillment_due,
        ["string", "date"],
        {("pickup", sunday): sunday, ("express", friday): monday},
    )
    check(
        shop_rules.delivery_due,
        ["string", "date"],
        {("pickup", friday): None, ("overnight", friday): monday},
    )


def test_february_is_peak_season_for_registrations_only(check):
    february = date(2024, 2, 1)
    july = date(2024, 7, 1)
    check(
        lambda day: season(day, ORDER_PEAK_MONTHS),
        ["date"],
        {february: "normal", july: "dip"},
    )
    check(
        lambda day: season(day, REGISTRATION_PEAK_MONTHS),
        ["date"],
        {february: "peak", july: "dip"},
    )


def test_standard_shipping_is_free_at_100_or_more(check):
    cases = {
        ("standard", 99): 25,
        ("standard", 100): 0,
        ("standard", None): 25,
        ("express", 100): 55,
        ("owl", 1): None,
    }
    check(
        lambda *cols: shop_rules.shipping_price_range(*cols)[1],
        ["string", "int"],
        cases,
    )


def test_fraud_score_is_clamped_at_zero_before_retry_penalty(check):
    cases = {
        ("credit_card", "occasional", 1001, True): Decimal("0.45"),
        ("paypal", "regular", 1000, False): Decimal("0.15"),
        ("voucher", "premium", 10, True): Decimal("0.05"),
        (None, None, None, False): 0,
    }
    check(shop_rules.base_fraud_score, ["string", "string", "int", "boolean"], cases)


def test_sku_does_not_truncate_long_ids(check):
    cases = {
        ("gadgets", 42): "GAD00000042",
        ("tv", 5_000_000_001): "TV5000000001",
        (None, 1): None,
    }
    check(shop_rules.sku, ["string", "bigint"], cases)
