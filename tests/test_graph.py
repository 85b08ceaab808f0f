"""Tests comparing graph algorithms with brute-force reference implementations."""

import random

import pytest

from tests.support import create_df, physical_plan, collect_tuples
from tillhouse.operators.graph import find_connected_components, find_nearest_sources

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000_000_001, leaf) for leaf in range(100, 250)),
        (900, 900),
        (901, None),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)] * 2

    components = {}
    for src, dst in edges:
        if dst not in (src, None):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    result_df = find_connected_components(
        create_df(spark, "node bigint, neighbour bigint", edges)
    )
    assert collect_tuples(result_df) == sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


@pytest.mark.parametrize("hops_per_fold", [2, 100])
def test_nearest_source_minimizes_hops_then_source_id(
    spark, monkeypatch, hops_per_fold
):
    monkeypatch.setattr("tillhouse.operators.graph.HOPS_PER_FOLD", hops_per_fold)
    rng = random.Random(6)
    memberships = {(rng.randrange(90), rng.randrange(60)) for _ in range(130)}
    sources = [3, 40, 41, 77, 500]

    visited = frontier = {node: (0, node) for node in sources}
    while frontier:
        candidates = [
            (node, (frontier[parent][0] + 1, frontier[parent][1]))
            for parent, parent_hub in memberships
            for node, hub in memberships
            if parent in frontier and hub == parent_hub and node not in visited
        ]
        frontier = dict(sorted(candidates, reverse=True))
        visited = visited | frontier
    result_df = find_nearest_sources(
        create_df(spark, "node int, hub int", memberships),
        create_df(spark, "node int", zip(sources)),
    )
    assert collect_tuples(result_df, "node", "hops", "source") == sorted(
        (node, *nearest) for node, nearest in visited.items()
    )
    assert max(
        hops for hops, _ in visited.values()
    ) > 3 and "Union" not in physical_plan(result_df)
