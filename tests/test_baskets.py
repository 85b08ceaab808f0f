"""Tests for market basket analysis against brute force, using data with one hot product and a few very long baskets."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from tests.support import create_df, collect_tuples
from tillhouse.operators import baskets
from tillhouse.operators.baskets import (
    explode_basket_items,
    compute_cooccurrence_pagerank,
    find_frequent_itemsets,
    count_neighbours,
)


def generate_item_lists():
    rng = random.Random(7)
    catalogue = [-65, -1, 0, 63, 64, 5_000_000_001, *range(2, 20)]
    short_baskets = [
        [1, *rng.choices(catalogue, k=rng.randrange(5))] for _ in range(70)
    ]
    long_baskets = [rng.sample(catalogue, 18) for _ in range(5)]
    duplicate_baskets = [
        long_baskets[0][::-1],
        *[[2, 3, 4, 700, 701]] * 2,
        *[[5, 6, 800, 801]] * 3,
    ]
    return [
        *short_baskets,
        *long_baskets,
        *duplicate_baskets,
        None,
        [],
        [None],
        [999],
        [2, 2, None],
    ]


BASKETS = [sorted(set(items or ()) - {None}) for items in generate_item_lists()]
PAIR_COUNTS = Counter(pair for basket in BASKETS for pair in permutations(basket, 2))


@pytest.fixture
def members(spark):
    return explode_basket_items(
        create_df(
            spark, "id int, items array<bigint>", enumerate(generate_item_lists())
        ),
        "id",
        "items",
    )


@pytest.mark.parametrize("long_basket", [2, 100])
def test_frequent_itemsets_are_exact_regardless_of_long_basket_threshold(
    members, long_basket
):
    for size, itemsets_df in enumerate(
        find_frequent_itemsets(members, 3, max_size=4, long_basket=long_basket), start=1
    ):
        counts = Counter(
            items for basket in BASKETS for items in combinations(basket, size)
        )
        assert collect_tuples(itemsets_df) == sorted(
            (*items, count) for items, count in counts.items() if count >= 3
        )


def test_counts_distinct_neighbours(members):
    counts = Counter(item for item, _ in PAIR_COUNTS)
    assert collect_tuples(count_neighbours(members)) == sorted(
        {**counts, 999: 0}.items()
    )


def test_skips_expanding_single_long_basket_and_tiles_second(spark, monkeypatch):
    tile_sizes = []
    original_basket_tiles = baskets.basket_tiles

    def capture_tile_sizes(members, words):
        tiles_df = original_basket_tiles(members, words)
        tile_sizes[:] = [
            size
            for (size,) in collect_tuples(
                tiles_df.selectExpr("size(items) * size(words)")
            )
        ]
        return tiles_df

    def get_degree_histogram(*item_lists):
        basket_items_df = explode_basket_items(
            create_df(spark, "id int, items array<bigint>", enumerate(item_lists)),
            "id",
            "items",
        )
        return Counter(
            count for _, count in collect_tuples(count_neighbours(basket_items_df))
        )

    monkeypatch.setattr(baskets, "basket_tiles", capture_tile_sizes)
    sparse_ids = list(range(0, 200_000, 100))
    assert (
        get_degree_histogram(sparse_ids, [0, 1]) == {1999: 1999, 2000: 1, 1: 1}
        and sum(tile_sizes) == 1
    )
    assert (
        get_degree_histogram(sparse_ids, [1, *sparse_ids[:600]])
        == {1999: 1400, 2000: 600, 600: 1}
        and max(tile_sizes) < sum(tile_sizes) / 10
    )


@pytest.mark.parametrize("broadcast_scores", [0, 1000])
def test_pagerank_matches_edge_list_reference(members, broadcast_scores):
    out_weights = Counter()
    for (item, _), weight in PAIR_COUNTS.items():
        out_weights[item] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(6):
        contributions = Counter()
        for (src, dst), weight in PAIR_COUNTS.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            item: 0.15 / len(out_weights) + 0.85 * contributions[item]
            for item in out_weights
        }

    result_df = compute_cooccurrence_pagerank(
        members, steps=6, damping=0.85, broadcast_scores=broadcast_scores
    )
    assert dict(collect_tuples(result_df)) == pytest.approx(scores, rel=1e-9)
