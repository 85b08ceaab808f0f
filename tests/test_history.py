"""Tests for SCD Type 2 invariants, regardless of how records are split across loads."""

import random
from dataclasses import replace

import pytest

from tests.support import list_data_files, create_df, collect_tuples
from tillhouse.operators.history import HistoryLayout, build_history
from tillhouse.plans.curation import load_history, place_versions
from tillhouse.sources.table import Table

SCHEMA = "id bigint, at int, uuid string, is_active boolean"
LAYOUT = HistoryLayout("id", "at", "uuid")
PERIOD = ("id", "at", "uuid", "effective_to", "is_active")


def generate_records():
    rng = random.Random(4)
    ids = [1] * 10 + [0, -4, 5_000_000_001] + list(range(2, 15))
    return [
        (
            rng.choice(ids),
            rng.randrange(40),
            f"{rng.getrandbits(32):08x}",
            rng.random() < 0.5,
        )
        for _ in range(240)
    ]


def expected_periods(records):
    ordered = sorted(row[:3] for row in records)
    end_times = [
        next_row[1] if next_row and next_row[0] == row[0] else None
        for row, next_row in zip(ordered, [*ordered[1:], None])
    ]
    return [(*row, end, end is None) for row, end in zip(ordered, end_times)]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "history"))


@pytest.mark.usefixtures("like_a_cluster")
def test_initial_load_builds_contiguous_periods_with_consecutive_surrogate_keys(spark):
    records = generate_records()
    history_df = build_history(
        create_df(
            spark, SCHEMA, [*records, (None, 1, "x", True), (1, None, "y", True)]
        ),
        LAYOUT,
    )
    assert collect_tuples(history_df, *PERIOD, "sk_id") == [
        (*row, key) for key, row in enumerate(expected_periods(records), 1)
    ]
    assert collect_tuples(history_df, "id", "at", "uuid", "source_is_active") == sorted(
        records
    )


def test_incremental_load_preserves_keys_leaves_gaps_and_skips_records_up_to_watermark(
    spark, table
):
    first_batch = [(1, 10, "a", True), (1, 20, "b", True), (2, 30, "c", True)]
    second_batch = [
        (1, 30, "at the mark", True),
        (3, 5, "late", True),
        (1, 40, "d", True),
        (4, 31, "e", True),
    ]
    load_history(create_df(spark, SCHEMA, first_batch), table, LAYOUT)
    load_history(create_df(spark, SCHEMA, first_batch + second_batch), table, LAYOUT)
    assert collect_tuples(
        table.read(), "sk_id", "uuid", "effective_to", "is_active", "load_no"
    ) == [
        (1, "a", 20, False, 1),
        (2, "b", 40, False, 1),
        (3, "c", None, True, 1),
        (5, "d", None, True, 2),
        (6, "e", None, True, 2),
    ]

    files_before = list_data_files(table.path)
    load_history(create_df(spark, SCHEMA, first_batch + second_batch), table, LAYOUT)
    assert list_data_files(table.path) == files_before


def test_load_into_empty_history_inserts_all_records(spark, table):
    load_history(create_df(spark, SCHEMA, []), table, LAYOUT)
    load_history(create_df(spark, SCHEMA, [(1, -5, "a", True)]), table, LAYOUT)
    assert collect_tuples(table.read(), "sk_id", "uuid") == [(1, "a")]


@pytest.mark.usefixtures("like_a_cluster")
def test_out_of_order_versions_yield_same_periods_and_stable_surrogate_keys(
    spark, table
):
    records, keys = generate_records(), set()
    for start, end in [(0, 80), (60, 160), (160, 240), (100, 240)]:
        place_versions(create_df(spark, SCHEMA, records[start:end]), table, LAYOUT)
        assert collect_tuples(table.read(), *PERIOD) == expected_periods(records[:end])
        previous_keys, keys = keys, set(collect_tuples(table.read(), "sk_id", "uuid"))
        assert previous_keys <= keys
        assert sorted(key for key, _ in keys) == list(range(1, end + 1))


def test_incremental_load_between_backfills_keeps_surrogate_keys_unique(spark, table):
    for load_fn, record in [
        (place_versions, (1, 10, "a")),
        (load_history, (2, 20, "b")),
        (place_versions, (3, 5, "c")),
    ]:
        load_fn(
            create_df(spark, f"{SCHEMA}, load_no int", [(*record, True, 1)]),
            table,
            LAYOUT,
        )
    assert collect_tuples(table.read(), "sk_id", "uuid") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_column_names_are_configurable_and_surrogate_key_is_optional(spark, table):
    spec = replace(
        LAYOUT, keyed=False, valid_from="since", valid_to="until", active_flag="current"
    )
    place_versions(create_df(spark, SCHEMA, [(1, 20, "b", False)]), table, spec)
    place_versions(create_df(spark, SCHEMA, [(1, 10, "a", True)]), table, spec)
    assert set(table.read().columns) == {
        "id",
        "at",
        "uuid",
        "is_active",
        "since",
        "until",
        "current",
    }
    assert collect_tuples(table.read(), "since", "until", "current") == [
        (10, 20, False),
        (20, None, True),
    ]
