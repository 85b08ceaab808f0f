"""Tests for the as-of join against a brute-force reference implementation."""

import random

import pytest

from tests.support import create_df, sort_nulls_first, physical_plan, collect_tuples
from tillhouse.operators import as_of
from tillhouse.operators.as_of import AsOfLookup

pytestmark = pytest.mark.usefixtures("like_a_cluster")

VERSIONS_SCHEMA = "key string, effective_from int, effective_to int, label string"
FACTS_SCHEMA = "id int, key string, at int"


def generate_histories():
    """Generate long and short version histories with gaps, zero-length intervals, nulls, and open and closed ends."""
    rng, versions = random.Random(3), []
    for key, version_count, is_open_ended in [
        ("busy", 300, True),
        ("ended", 20, False),
        ("five", 5, True),
        ("one", 1, True),
    ]:
        start = 10
        for i in range(version_count):
            end = start + rng.choice([0, 1, 2, 5])
            is_current = is_open_ended and i == version_count - 1
            versions.append(
                (
                    key,
                    start,
                    None if is_current else end,
                    f"{key} {i}" if i % 9 else None,
                )
            )
            start = end + rng.choice([0, 0, 0, 2])
    return versions


def facts():
    events = [
        (key, ts)
        for key in ("busy", "ended", "five", "one", "unknown", None)
        for ts in (None, *range(900))
    ]
    return [(fact_id, *event) for fact_id, event in enumerate(events)]


@pytest.mark.parametrize("era_size", [4, 32, 1000])
def test_joins_each_fact_to_effective_version(spark, era_size):
    versions = generate_histories()
    fact_rows = facts()
    matched = [
        (*fact, label)
        for fact in fact_rows
        for key, start, end, label in versions
        if fact[1] == key
        and fact[2] is not None
        and start <= fact[2]
        and (end is None or fact[2] < end)
    ]
    unmatched = [
        (*fact, None) for fact in set(fact_rows) - {row[:3] for row in matched}
    ]

    lookup = AsOfLookup(
        create_df(spark, VERSIONS_SCHEMA, versions), "key", ["label"], era_size=era_size
    )
    assert collect_tuples(
        lookup.join(create_df(spark, FACTS_SCHEMA, fact_rows), "at")
    ) == sort_nulls_first(matched)
    assert collect_tuples(
        lookup.join(create_df(spark, FACTS_SCHEMA, fact_rows), "at", "left")
    ) == sort_nulls_first(matched + unmatched)


@pytest.mark.parametrize(("limit", "broadcast"), [(1000, True), (1, False)])
def test_broadcasts_eras_only_below_threshold(spark, monkeypatch, limit, broadcast):
    monkeypatch.setattr(as_of, "BROADCAST_ERAS", limit)
    lookup = AsOfLookup(
        create_df(spark, VERSIONS_SCHEMA, generate_histories()),
        "key",
        ["label"],
        era_size=32,
    )
    plan = physical_plan(lookup.join(create_df(spark, FACTS_SCHEMA, facts()), "at"))
    assert ("Broadcast" in plan) == broadcast
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_lookup_columns_overwrite_conflicting_fact_columns(spark):
    lookup = AsOfLookup(
        create_df(spark, VERSIONS_SCHEMA, [("a", 0, None, "theirs")]), "key", ["label"]
    )
    assert collect_tuples(
        lookup.join(
            create_df(spark, "label string, key string, at int", [("own", "a", 1)]),
            "at",
        )
    ) == [("a", 1, "theirs")]
    with pytest.raises(ValueError, match="inner"):
        lookup.join(create_df(spark, FACTS_SCHEMA, []), "at", "full")
