"""Tests that approximate queries stay within their error bounds and that their non-estimated columns are exact."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_dicts, query_raw_zone, collect_tuples
from tillhouse.plain_sql import statement
from tillhouse.quality.profile import column_profile
from tillhouse.reports.sketches import (
    approx_best_sellers,
    approx_distinct_buyers,
    approx_payment_quantiles,
    find_heavy_hitter_products,
)
from tillhouse.sources.entities import BOOLEAN, ENTITIES, NUMBER, TEXT, WHOLE


@pytest.fixture(params=["large_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def exact(raw_dir, sql, key_length):
    """Run a query and return a dictionary mapping each row's first ``key_length`` values to its remaining values."""
    rows = (tuple(row.values()) for row in query_raw_zone(raw_dir, sql))
    return {row[:key_length]: row[key_length:] for row in rows}


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_buyers(spark, shop):
    expected = exact(
        shop,
        f"""SELECT delivery_country, order_year, order_month, count(*), count(DISTINCT customer_id)
        FROM ({statement("latest_orders")}) WHERE order_date IS NOT NULL AND customer_id <> 0
        GROUP BY delivery_country, ROLLUP (order_year, order_month)""",
        key_length=3,
    )
    result = {
        row[:3]: row[3:] for row in collect_tuples(approx_distinct_buyers(spark, shop))
    }
    assert result == {
        group: (orders, about(buyers)) for group, (orders, buyers) in expected.items()
    }


def test_payment_quantiles(spark, shop):
    expected = exact(
        shop,
        f"""SELECT payment_method, currency_code, list(order_amount ORDER BY order_amount)
        FROM ({statement("latest_payments")}) WHERE is_successful_payment AND order_amount IS NOT NULL GROUP BY ALL""",
        key_length=2,
    )
    result = {
        row[:3]: row[3:]
        for row in collect_tuples(approx_payment_quantiles(spark, shop))
    }
    assert len(result) == 3 * len(expected)
    for group, (amounts,) in expected.items():
        assert result[(*group, 50)] <= result[(*group, 90)] <= result[(*group, 99)]
        for percentile in (50, 90, 99):
            count, amount = result[(*group, percentile)]
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.005 * count + 1
            assert count == len(amounts) and min_rank <= max_rank
            assert (
                min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
            )


def assert_best_sellers(result_df, expected):
    actual = {row[:2]: row[2:] for row in collect_tuples(result_df)}
    assert {
        key
        for key, (line_count, total) in expected.items()
        if line_count >= 0.005 * total
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        line_count, expected_total = expected[key]
        assert (
            total == expected_total
            and line_count >= 0.004 * total
            and abs(estimate - line_count) <= 0.001 * total
        )


def test_best_sellers(spark, shop):
    expected = exact(
        shop,
        f"""SELECT order_year, product_id, count(*), sum(count(*)) OVER (PARTITION BY order_year)
        FROM ({statement("latest_lines")}) WHERE order_year IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2""",
        key_length=2,
    )
    assert_best_sellers(approx_best_sellers(spark, shop), expected)


def test_best_sellers_near_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = "CASE WHEN id % 200 < 20 THEN id % 200 WHEN id % 251 < 20 THEN 200 + id % 251 ELSE -id END"
    lines_df = spark.range(400_000).selectExpr(
        "2024 AS order_year", f"{product_id_expr} AS product_id"
    )
    expected = {
        row[:2]: (row[2], 400_000)
        for row in collect_tuples(
            lines_df.groupBy(lines_df.columns).count().filter("count > 1")
        )
    }
    assert_best_sellers(find_heavy_hitter_products(lines_df, 0.005), expected)


def test_column_profile(spark, shop):
    expected = {}
    for entity in ENTITIES:
        rows = query_raw_zone(shop, f"FROM raw_{entity.name}")
        for field in (
            field
            for field in entity.schema
            if field.dataType in (TEXT, WHOLE, NUMBER, BOOLEAN)
        ):
            values = [row[field.name] for row in rows if row[field.name] is not None]
            strings = values if field.dataType == TEXT else []
            numbers = (
                [value for value in values if math.isfinite(value)]
                if field.dataType in (WHOLE, NUMBER)
                else []
            )
            expected[f"raw_{entity.name}", field.name] = {
                "row_count": len(rows),
                "null_count": len(rows) - len(values),
                "blank_count": (
                    sum(not text.strip(" ") for text in strings)
                    if field.dataType == TEXT
                    else None
                ),
                "max_length": max(map(len, strings), default=None),
                "min_value": min(numbers, default=None),
                "max_value": max(numbers, default=None),
                "approx_distinct": about(len(set(map(repr, values)))),
            }
    result = {
        (row.pop("table_name"), row.pop("column_name")): row
        for row in collect_dicts(column_profile(spark, shop))
    }
    assert result == expected
