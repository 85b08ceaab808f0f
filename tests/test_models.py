"""Tests for model accuracy on held-out data, leakage past the cutoff, and output completeness on edge-case data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest

from tests.support import (
    collect_dicts,
    create_df,
    payment,
    query_raw_zone,
    collect_tuples,
    write_raw_zone,
)
from tillhouse.models.anomalies import payment_anomaly_scores
from tillhouse.models.chargebacks import chargeback_model
from tillhouse.models.clusters import customer_clusters
from tillhouse.models.demand import category_demand_forecast
from tillhouse.models.recommendations import (
    recommend_by_community,
    detect_buyer_communities,
    product_recommendations,
)
from tillhouse.models.repurchase import repurchase_model
from tillhouse.plain_sql import statement

JULY = date(2024, 7, 1)
OCTOBER = date(2024, 10, 1)
SALES_SQL = statement("completed_orders")
PURCHASES_SQL = f"SELECT * FROM ({SALES_SQL}) WHERE customer_id <> 0"


@pytest.fixture(params=["large_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(shop, large_shop):
    """Return whether the dataset has enough signal to evaluate model accuracy."""
    return shop == large_shop


def query_sorted_rows(shop, sql):
    return sorted(tuple(row.values()) for row in query_raw_zone(shop, sql))


def area_under_roc(labels_and_scores):
    positives, negatives = (
        np.sort([score for label, score in labels_and_scores if label is target])
        for target in (True, False)
    )
    return (
        (
            np.searchsorted(negatives, positives, "left")
            + np.searchsorted(negatives, positives, "right")
        ).mean()
        / 2
        / len(negatives)
    )


def test_chargeback_model(spark, shop, learnable):
    result = collect_tuples(chargeback_model(spark, shop))
    assert [row[:2] for row in result] == query_sorted_rows(
        shop,
        f"""SELECT payment_id, has_chargeback FROM ({statement("latest_payments")})
        WHERE is_successful_payment AND payment_date >= '2024-01-01'""",
    )
    assert all(0 <= risk <= 1 for _, _, risk in result)
    if learnable:
        assert area_under_roc([row[1:] for row in result]) >= 0.73
        assert (
            0.7 <= sum(row[2] for row in result) / sum(row[1] for row in result) <= 1.3
        )


def test_repurchase_model(spark, shop, learnable):
    result = collect_tuples(repurchase_model(spark, shop))
    assert [row[:3] for row in result] == query_sorted_rows(
        shop,
        f"""SELECT customer_id, count(*) FILTER (order_date < '{JULY}') AS past,
            bool_or(order_date BETWEEN '{JULY}' AND '2024-12-31')
        FROM ({PURCHASES_SQL}) GROUP BY 1 HAVING past > 0""",
    )
    assert all(0 <= row[3] <= 1 for row in result)
    if learnable:
        assert area_under_roc([row[2:] for row in result]) >= 0.72


def test_customer_clusters(spark, shop, learnable):
    result = collect_tuples(customer_clusters(spark, shop))
    expected_sql = f"SELECT customer_id, recency_days, frequency, monetary FROM ({statement('customer_rfm')})"
    assert [row[:4] for row in result] == query_sorted_rows(shop, expected_sql)
    assert {row[4] for row in result} <= {0, 1, 2}
    if learnable:
        features = np.log1p(np.array([row[1:4] for row in result], float).clip(0))
        features, labels = (features - features.mean(0)) / features.std(0), np.array(
            [row[4] for row in result]
        )
        distances = np.array(
            [
                ((features - features[labels == cluster].mean(0)) ** 2).sum(1)
                for cluster in range(3)
            ]
        )
        assert distances[labels, range(len(result))].sum() <= 0.5 * (features**2).sum()
        assert (distances.argmin(0) == labels).mean() >= 0.95


def test_recommendations(spark, shop, learnable):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    recommendations = defaultdict(list)
    for row in query_raw_zone(
        shop, f"SELECT customer_id, order_date, order_items FROM ({PURCHASES_SQL})"
    ):
        for product_id in {item["product_id"] for item in row["order_items"] or ()} - {
            None
        }:
            (train_purchases if row["order_date"] < JULY else holdout_purchases)[
                row["customer_id"]
            ].add(product_id)
    buyer_counts = Counter(
        product_id for products in train_purchases.values() for product_id in products
    )
    for customer_id, rank, product_id, score in collect_tuples(
        product_recommendations(spark, shop)
    ):
        recommendations[customer_id].append((-score, product_id))
        assert rank == len(recommendations[customer_id])

    assert set(recommendations) == set(train_purchases)
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = 0
    baseline_hits = 0
    for customer_id, entries in recommendations.items():
        candidates = [
            product_id
            for product_id in popularity_ranking
            if product_id not in train_purchases[customer_id]
        ]
        recommended_ids = {product_id for _, product_id in entries}
        assert entries == sorted(entries) and recommended_ids <= set(candidates)
        assert len(entries) == len(recommended_ids) == min(10, len(candidates))
        hits += bool(recommended_ids & holdout_purchases[customer_id])
        baseline_hits += bool(set(candidates[:10]) & holdout_purchases[customer_id])
    if learnable:
        assert hits >= 1.3 * baseline_hits


def test_co_purchased_products_are_recommended_regardless_of_id_distance(spark):
    bundles = [range(first_id, first_id + 12) for first_id in range(1, 2000, 100)]
    rows = [
        (10 * index + buyer, product_id)
        for index, bundle in enumerate(bundles)
        for buyer in range(5)
        for product_id in bundle
    ]
    purchases_df = create_df(
        spark, "customer_id bigint, product_id bigint", [*rows, (99, 1), (99, 2)]
    )
    recommendations_df = recommend_by_community(
        detect_buyer_communities(purchases_df), 10
    )
    assert collect_tuples(
        recommendations_df.filter("customer_id = 99"), "product_id"
    ) == list(zip(range(3, 13)))


def test_demand_forecast(spark, shop, learnable):
    units_sold = Counter()
    for row in query_raw_zone(
        shop,
        f"SELECT order_date, unnest(order_items, recursive := true) FROM ({SALES_SQL})",
    ):
        category = (row["category"] or "").strip(" ").lower()
        if category and (row["quantity"] or 0) > 0:
            units_sold[category, row["order_date"]] += row["quantity"]
    categories = sorted({category for category, day in units_sold if day < OCTOBER})
    baseline_days, forecast_days = (
        [start + timedelta(days) for days in range(92)] for start in (JULY, OCTOBER)
    )

    result = collect_tuples(category_demand_forecast(spark, shop))
    assert [row[:3] for row in result] == [
        (category, day, units_sold[category, day])
        for category in categories
        for day in forecast_days
    ]
    assert all(row[3] >= 0 for row in result)
    if learnable:
        baseline_mean = {
            category: fmean(units_sold[category, day] for day in baseline_days)
            for category in categories
        }
        squared_error = sum(
            (actual - forecast) ** 2 for _, _, actual, forecast in result
        )
        assert squared_error <= 0.7 * sum(
            (actual - baseline_mean[category]) ** 2 for category, _, actual, _ in result
        )


@pytest.mark.parametrize(
    ("model", "cutoff", "columns"),
    [
        (repurchase_model, JULY, ("customer_id", "buy_probability")),
        (product_recommendations, JULY, ("customer_id", "product_id", "score")),
        (
            category_demand_forecast,
            OCTOBER,
            ("category", "sales_date", "forecast_units"),
        ),
    ],
    ids=["repurchase", "recommendations", "demand"],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, tmp_path, sample_shop, model, cutoff, columns
):
    pre_cutoff_sql = f"SELECT order_id FROM ({SALES_SQL}) WHERE order_date < '{cutoff}'"
    orders = query_raw_zone(
        sample_shop, f"FROM raw_orders WHERE order_id IN ({pre_cutoff_sql})"
    )
    raw_dirs = sample_shop, write_raw_zone(tmp_path, orders=orders)
    full, pre_cutoff = (
        {row[:-1]: row[-1] for row in collect_tuples(model(spark, raw_dir), *columns)}
        for raw_dir in raw_dirs
    )
    assert full and full == pytest.approx(pre_cutoff, rel=1e-6)


def test_holdout_chargebacks_and_record_timestamps_do_not_leak_into_risk_scores(
    spark, tmp_path, sample_shop
):
    holdout_sql = f"SELECT payment_id FROM ({statement('latest_payments')}) WHERE payment_date >= '2024-01-01'"
    masked_sql = f"""SELECT * REPLACE (if(payment_id IN ({holdout_sql}), 0, chargeback_amount) AS chargeback_amount,
        NULL AS chargeback_date, NULL AS chargeback_reason, NULL AS updated_at, TIMESTAMP '2025-01-01' AS landed_at)
        FROM raw_payments"""
    raw_dirs = sample_shop, write_raw_zone(
        tmp_path, payments=query_raw_zone(sample_shop, masked_sql)
    )
    full, masked = (
        dict(collect_tuples(chargeback_model(spark, raw_dir), "payment_id", "risk"))
        for raw_dir in raw_dirs
    )
    assert full and full == pytest.approx(masked, rel=1e-6)


def test_every_payment_gets_a_finite_anomaly_score(spark, shop):
    result = collect_tuples(
        payment_anomaly_scores(spark, shop), "payment_id", "anomaly_score"
    )
    assert [row[:1] for row in result] == query_sorted_rows(
        shop, "SELECT DISTINCT payment_id FROM raw_payments"
    )
    assert all(0 <= score < math.inf for _, score in result)


def test_anomalies_are_scored_against_per_customer_baseline(spark, tmp_path):
    # The IP addresses are synthetic.
    def build_payment(
        payment_id,
        customer_id,
        amount=20.0,
        time="13:00:00",
        device="mobile",
        address="240.0.0.1",
    ):
        metadata = {"device_type": device, "ip_address": address}
        fields = {
            "order_amount": amount,
            "payment_time": time,
            "payment_metadata": metadata,
        }
        return payment(
            payment_id, "2024-05-01 14:00:00", customer_id=customer_id, **fields
        )

    other_profile = {
        "amount": 900.0,
        "time": "03:00:00",
        "device": "desktop",
        "address": "240.0.0.2",
    }
    payments = [build_payment(i, 1) for i in range(100, 120)] + [
        build_payment(i, 2, **other_profile) for i in range(200, 220)
    ]
    payments += [
        build_payment(i, 1, **{feature: value})
        for i, (feature, value) in enumerate(other_profile.items())
    ]
    payments += [
        build_payment(4, 1, None, "noon", "", None),
        build_payment(5, None),
        build_payment(6, 0, device="tablet"),
        payments[0],
    ]

    result_df = payment_anomaly_scores(
        spark, write_raw_zone(tmp_path, payments=payments)
    )
    scores = {row["payment_id"]: row for row in collect_dicts(result_df)}
    assert [scores[payment_id]["main_reason"] for payment_id in range(5)] == [
        *other_profile,
        None,
    ]
    assert set(
        sorted(scores, key=lambda payment_id: -scores[payment_id]["anomaly_score"])[:4]
    ) == {0, 1, 2, 3}
    assert scores[2]["device_surprise"] == pytest.approx(math.log(23), abs=1e-6)
    assert scores[6]["device_surprise"] == scores[200]["time_surprise"] == 0
