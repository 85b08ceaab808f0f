"""Test MinHash signatures, connected components and near-duplicate grouping against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import collect_dicts, create_df, sort_nulls_first, collect_tuples
from tillhouse.llm import components, near_duplicates
from tillhouse.llm.minhash import hash_shingles, compute_signatures
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def expected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def variant(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("n_words", [6, 60, 3000])
def test_signatures_estimate_jaccard_similarity_even_with_sparse_bins(n_words):
    word_lists = [[f"{pair_id}-{i}" for i in range(n_words)] for pair_id in range(60)]
    texts = [
        " ".join(words[:length])
        for words in word_lists
        for length in (n_words, n_words * 2 // 3)
    ]
    signatures = compute_signatures(*hash_shingles(pa.array(texts), 1), len(texts), 160)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        2 / 3, abs=0.03
    )
    assert not np.any(signatures[0] == signatures[2])


@pytest.mark.parametrize("last_links", [8, 1000])
def test_connected_components_of_chain_and_star_graphs(spark, monkeypatch, last_links):
    monkeypatch.setattr(components, "LAST_LINKS", last_links)
    edges = [
        *((node + 1, node) for node in range(40)),
        *((leaf, 100) for leaf in range(101, 200)),
    ]
    edges += [(300, 301), (301, 300)]
    labels = dict(
        collect_tuples(
            components.connected_components(
                create_df(spark, "node bigint, neighbour bigint", edges)
            )
        )
    )
    assert expected_components(labels, labels.items()) == expected_components(
        labels, edges
    )
    assert len(set(labels.values())) == 3 and len(labels) == 143


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("few_stars", [0, 1000])
def test_groups_match_brute_force_near_similarity_threshold(
    spark, monkeypatch, few_stars
):
    monkeypatch.setattr(near_duplicates, "FEW_STARS", few_stars)
    rng = random.Random(8)
    texts = [
        variant(rng, generate_text(seed, 100), rng.randrange(2, 6))
        for seed in range(4)
        for _ in range(20)
    ]
    texts += [
        variant(rng, generate_text(seed, 100), rng.randrange(1, 3))
        for seed in range(4)
        for _ in range(20)
    ]
    for _ in range(25):
        texts.append(variant(rng, texts[-1], 2))
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(seed, rng.randrange(30))}"
        for seed in range(50, 120)
    ]
    texts += [
        generate_text("edge", 11),
        generate_text("edge", 13),
        generate_text("edge", 8),
        "A b",
        "a\tB ",
        "É b",
        "é b",
        "a b c",
    ]

    shingles = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[start : start + 4]) for start in range(max(len(words) - 3, 1))}
        for words in shingles
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    component_ids = expected_components(range(len(shingles)), edges)
    result = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(shingle_words=4)
    )
    expected = [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in sorted(component_ids.items())
    ]
    assert (
        collect_tuples(result, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_groups_similar_texts_when_bucket_representative_matches_neither(spark):
    shared_words = [f"shared{i}" for i in range(200)]
    endings = [[f"own{i}" for i in range(60)], ["one"], ["other"]]
    texts = [" ".join(shared_words + ending) for ending in endings]
    assert (
        len(set(compute_signatures(*hash_shingles(pa.array(texts), 1), 3, 1).flat)) == 1
    )
    result = group_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(shingle_words=1, bands=1, band_bins=1),
    )
    assert collect_tuples(result, "doc_id", "component_id") == [(0, 0), (1, 1), (2, 1)]


def test_candidate_pair_count_is_bounded_for_large_groups_and_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(9)
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    texts = [variant(rng, generate_text("near", 200), 1) for _ in range(1000)] + [
        generate_text("exact", 50)
    ] * 1000
    texts += [
        f"{generate_text('boilerplate', 100)} {generate_text(seed, 30)}"
        for seed in range(1000)
    ]
    assert drop_near_duplicates(documents(spark, enumerate(texts))).count() == 1002
    assert sum(pair_counts) < 10 * len(texts)

    # These variants connect almost only through the original, which comes last and so is never a bucket representative.
    pair_counts.clear()
    texts = [variant(rng, generate_text("loose", 200), 4) for _ in range(1500)] + [
        generate_text("loose", 200)
    ]
    assert drop_near_duplicates(documents(spark, enumerate(texts))).count() == 1
    assert sum(pair_counts) < 40 * len(texts)


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_documents(), (910, ""), (None, generate_text("twice", 40))]
    result = collect_dicts(group_near_duplicates(documents(spark, rows)))
    assert len(result) == len(rows)
    dropped = [
        (row["doc_id"], row["component_id"]) for row in result if not row["kept"]
    ]
    assert sort_nulls_first(dropped) == [(None, 903), (904, 903)]
    assert all(
        (row["n_shingles"] == 0) == (not (row["text"] or "").strip()) for row in result
    )

    deduplicated_rows = collect_dicts(drop_near_duplicates(documents(spark, rows)))
    expected = {(row["doc_id"], row["text"]) for row in result if row["kept"]}
    assert sort_nulls_first(
        (row["doc_id"], row["text"]) for row in deduplicated_rows
    ) == sort_nulls_first(expected)
    assert_extra_columns_preserved(result + deduplicated_rows)
