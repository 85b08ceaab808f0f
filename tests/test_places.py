"""Tests for selecting stored rows by locator and for the ordered join."""

import pytest

from tests.support import create_df, count_shuffles_with_column, collect_tuples
from tillhouse.operators.ordered import join_in_order
from tillhouse.operators.records import latest_per_key
from tillhouse.session import scratch_table
from tillhouse.sources import places
from tillhouse.sources.places import (
    ROWS_PER_BLOCK,
    RowSelection,
    select_one_per_key,
    with_row_locator,
)


@pytest.fixture(scope="module")
def stored(spark):
    """Return a DataFrame backed by two multi-block files with unique, duplicate and null keys."""
    key_expr = "if(id % 7 = 0, NULL, if(id % 3 = 0, id % 1000, id))"
    df = spark.range(0, 3 * ROWS_PER_BLOCK, numPartitions=2)
    return with_row_locator(
        scratch_table(
            df.selectExpr("id", f"{key_expr} AS number", f"string({key_expr}) AS name")
        )
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("most_blocks", "shuffles"), [(4, 0), (3, 1)])
def test_row_selection_splits_rows_with_and_without_broadcast(
    stored, monkeypatch, most_blocks, shuffles
):
    monkeypatch.setattr(places, "BROADCAST_BLOCKS", most_blocks)
    selection = RowSelection(stored.filter("id % 11 < 4"))
    assert collect_tuples(selection.keep(stored), "id") == collect_tuples(
        stored.filter("id % 11 < 4"), "id"
    )
    assert collect_tuples(selection.drop(stored), "id") == collect_tuples(
        stored.filter("id % 11 >= 4"), "id"
    )
    assert count_shuffles_with_column(selection.keep(stored), "name") == shuffles


@pytest.mark.parametrize("key", ["number", "name"])
def test_select_one_per_key_matches_direct_deduplication(stored, key):
    def deduplicate(df):
        return latest_per_key(df, [key], ["id"])

    assert collect_tuples(
        select_one_per_key(stored, key, deduplicate).keep(stored), "id"
    ) == collect_tuples(deduplicate(stored), "id")


def test_join_in_order_is_null_safe_and_does_not_fan_out(spark):
    df = create_df(
        spark,
        "key int, name string",
        [(None, "a"), (1, "b"), (1, "c"), (2, "d"), (3, "e")],
    )
    values_df = create_df(
        spark, "key int, value int", [(None, 5), (1, 6), (1, 6), (3, None), (4, 7)]
    )
    assert collect_tuples(join_in_order(df, values_df, ["key"])) == [
        (None, "a", 5),
        (1, "b", 6),
        (1, "c", 6),
        (3, "e", None),
    ]
