"""Tests comparing row numbers, lead/lag, and running and rolling aggregates with brute force on skewed keys."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import create_df, sort_nulls_first, collect_tuples
from tillhouse.operators.ordered import (
    with_global_row_number,
    with_adjacent_values,
    with_preceding_aggregate,
)
from tillhouse.operators.trailing import with_rolling_sums

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SCHEMA = "key int, step int, value int"


def generate_skewed_rows():
    rng = random.Random(1)
    keys = [7] * 12 + [None, -3] + list(range(10))
    return sort_nulls_first(
        (rng.choice(keys), step, rng.choice([None, *range(-5, 20)]))
        for step in range(600)
    )


def test_row_numbers_match_global_sort_order(spark):
    rows = generate_skewed_rows()
    result_df = with_global_row_number(
        create_df(spark, SCHEMA, reversed(rows)), ["key", "step"], "number", first=11
    )
    assert collect_tuples(result_df) == [
        (*row, row_number) for row_number, row in enumerate(rows, start=11)
    ]


def test_skewed_key_is_spread_across_partitions(spark):
    result_df = with_global_row_number(
        create_df(spark, SCHEMA, generate_skewed_rows()), ["key", "step"], "number"
    )
    assert (
        result_df.filter("key = 7").select(spark_partition_id()).distinct().count() >= 4
    )


def test_row_numbers_are_stable_for_nondeterministic_input(spark):
    nondeterministic_df = spark.range(200).selectExpr(
        "id", "reflect('java.util.UUID', 'randomUUID') AS token"
    )
    result_df = with_global_row_number(nondeterministic_df, ["token"], "number")
    assert collect_tuples(result_df, "number", "id") == collect_tuples(
        result_df, "number", "id"
    )
    assert collect_tuples(result_df, "number") == list(zip(range(1, 201)))


def test_row_numbering_handles_empty_input(spark):
    assert (
        with_global_row_number(
            create_df(spark, SCHEMA, []), ["key", "step"], "number"
        ).count()
        == 0
    )


@pytest.mark.parametrize("offset", [1, -1])
def test_adjacent_values_cross_partitions_but_not_keys(spark, offset):
    rows = [row for row in generate_skewed_rows() if row[0] is not None]
    numbered_df = with_global_row_number(
        create_df(spark, SCHEMA, rows), ["key", "step"], "place"
    )
    result_df = with_adjacent_values(
        numbered_df, ["key"], "place", offset, {"other": "step"}
    )
    steps = {(key, position): step for position, (key, step, _) in enumerate(rows)}
    expected = [
        (key, step, steps.get((key, position + offset)))
        for (key, position), step in steps.items()
    ]
    assert collect_tuples(result_df, "key", "step", "other") == expected


@pytest.mark.parametrize(("aggregate", "plain"), [(F.sum, sum), (F.max, max)])
def test_running_aggregate_covers_all_preceding_rows_per_key(spark, aggregate, plain):
    rows = generate_skewed_rows()

    def aggregate_preceding(key, step):
        values = [
            value
            for row_key, row_step, value in rows
            if row_key == key and row_step < step and value is not None
        ]
        return plain(values) if values else None

    result_df = with_preceding_aggregate(
        create_df(spark, SCHEMA, rows), ["key"], ["step"], aggregate, "value", "before"
    )
    assert collect_tuples(result_df) == [
        (key, step, value, aggregate_preceding(key, step)) for key, step, value in rows
    ]


def test_rolling_sums_include_both_bounds_and_ties_across_blocks(spark):
    rng = random.Random(2)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    events = [
        (event_id, rng.choice("aaab"), rng.randrange(-500, 500))
        for event_id in range(700)
    ]
    rows = [
        (event_id, key, epoch + timedelta(seconds=ts)) for event_id, key, ts in events
    ]
    df = create_df(spark, "id int, key string, at timestamp", rows)
    result_df = with_rolling_sums(df, "key", "at", 10, {"total": col("id")})
    assert collect_tuples(result_df, "id", "total") == [
        (
            event_id,
            sum(
                other_id
                for other_id, other_key, other_ts in events
                if other_key == key and ts - 10 <= other_ts <= ts
            ),
        )
        for event_id, key, ts in events
    ]
