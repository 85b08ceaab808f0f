"""Test budget allocation against exact fractions, prefix sampling within budgets, and token counts against tiktoken."""

import base64
import os
import random
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import length, lit

from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
)
from tests.support import collect_dicts, create_df, collect_tuples
from tillhouse.llm import mixing
from tillhouse.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    allocate_leaf_budgets,
    mix_sources,
)
from tillhouse.llm.tokens import SPLIT_PATTERN, VOCABULARY_FILENAME, token_count

SOURCE_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, domain string, lang string, source string"
)


def collect_budgets(spark, sizes, config, total_tokens):
    leaves = create_df(
        spark,
        "path array<string>, leaf_tokens bigint",
        zip(map(list, sizes), sizes.values()),
    )
    return {
        "".join(row["path"]): row["budget"]
        for row in collect_dicts(allocate_leaf_budgets(leaves, config, total_tokens))
    }


def test_unused_budget_is_redistributed_to_siblings_before_ancestors(spark):
    sizes = {"wea": 10, "web": 1000, "wda": 1000, "nea": 5000}
    config = MixtureConfig(max_epochs=1)
    assert collect_budgets(spark, sizes, config, 800) == {
        "wea": 10,
        "web": 190,
        "wda": 200,
        "nea": 400,
    }
    assert collect_budgets(spark, sizes, config, 4010) == {
        "wea": 10,
        "web": 995,
        "wda": 1000,
        "nea": 2005,
    }
    assert collect_budgets(spark, sizes, config, 6000) == {
        "wea": 10,
        "web": 1000,
        "wda": 1000,
        "nea": 3990,
    }
    assert collect_budgets(spark, sizes, config, 10**15) == sizes


def test_budgets_sum_to_total_and_match_exact_shares_within_rounding(spark):
    rng = random.Random(10)
    sizes = {
        a + b + c: int(10 ** rng.uniform(9, 13))
        for a in "abc"
        for b in "def"
        for c in "ghij"
    }
    weights = {
        ("a",): 7,
        (WILDCARD, "d"): 3,
        ("b", "d"): 0.5,
        (WILDCARD, WILDCARD, "g"): 0,
        ("c", WILDCARD, "h"): 9,
    }

    def get_weight(path):
        matching_keys = [
            key
            for key in weights
            if len(key) == len(path)
            and all(k in (WILDCARD, p) for k, p in zip(key, path))
        ]
        return Fraction(
            weights[min(matching_keys, key=lambda key: key.count(WILDCARD))]
            if matching_keys
            else 1
        )

    def get_capacity(path):
        return sum(
            2 * size
            for leaf, size in sizes.items()
            if leaf.startswith(path) and get_weight(leaf)
        )

    def allocate(path, budget):
        if len(path) == 3:
            return {path: budget}
        shares, pending = {}, {
            leaf[: len(path) + 1]
            for leaf in sizes
            if leaf.startswith(path) and get_weight(leaf)
        }
        while pending:
            budget_per_weight = (budget - sum(shares.values())) / sum(
                map(get_weight, pending)
            )
            saturated = {
                child
                for child in pending
                if get_capacity(child) <= budget_per_weight * get_weight(child)
            }
            shares |= {
                child: min(get_capacity(child), budget_per_weight * get_weight(child))
                for child in saturated or pending
            }
            pending -= set(shares)
        return {
            leaf: leaf_budget
            for child, child_budget in shares.items()
            for leaf, leaf_budget in allocate(child, child_budget).items()
        }

    total_tokens = get_capacity("") // 2
    budgets = collect_budgets(
        spark, sizes, MixtureConfig(weights, max_epochs=2), total_tokens
    )
    expected = allocate("", Fraction(total_tokens))
    assert sum(budgets.values()) == total_tokens and set(budgets) == set(expected)
    assert all(abs(budgets[leaf] - expected[leaf]) < 3 for leaf in expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_equivalent_siblings_are_grouped_for_allocation(spark, monkeypatch):
    group_counts = []
    original_fill_kinds = mixing._fill_kinds

    def spy_fill_kinds(groups):
        group_counts.append(groups.count())
        return original_fill_kinds(groups)

    monkeypatch.setattr(mixing, "_fill_kinds", spy_fill_kinds)
    sizes = {(f"host{i:05}",): (2, 50, 90)[i % 3] for i in range(9000)}
    budgets = collect_budgets(
        spark,
        sizes,
        MixtureConfig(levels=("source",), max_epochs=1),
        3000 * 2 + 6000 * 10 + 1234,
    )
    assert Counter(budgets.values()) == {
        2: 3000,
        10: 6000 - 1234,
        11: 1234,
    } and group_counts == [3]


@pytest.mark.usefixtures("like_a_cluster")
def test_samples_full_epochs_then_seeded_prefix_per_leaf(spark):
    rng = random.Random(11)
    rows = [
        (n, "x" * rng.randrange(1, 30), "web", "en", "large" if n >= 20 else "small")
        for n in range(600)
    ]

    def sample_mixture(total_tokens, seed=0, partitions=3):
        docs = create_df(spark, SOURCE_DOCUMENTS_SCHEMA, rows).repartition(partitions)
        result = mix_sources(
            docs, length("text"), MixtureConfig(seed=seed), total_tokens
        )
        return collect_tuples(
            result, "source", "epoch", "doc_id", "n_tokens", "tokens_taken"
        )

    result = sample_mixture(1600)
    for source in ("large", "small"):
        source_rows = [row for row in result if row[0] == source]
        assert (
            sum(row[4] for row in source_rows) == 800
            and sum(row[4] < row[3] for row in source_rows) <= 1
        )
    epoch_counts = Counter(row[:2] for row in result)
    assert (
        epoch_counts["small", 0]
        == epoch_counts["small", 1]
        == 20
        > epoch_counts["small", 2]
        > 0
        == epoch_counts["large", 1]
    )
    assert {row[:3] for row in result} < {
        row[:3] for row in sample_mixture(2000, partitions=5)
    }
    assert sample_mixture(1600, seed=1) != result


def test_handles_edge_case_rows(spark):
    rows = [(*row, None, "en", None) for row in edge_case_documents()]
    docs = documents(spark, rows, SOURCE_DOCUMENTS_SCHEMA).withColumn(
        "epoch", lit("old")
    )
    result = collect_dicts(mix_sources(docs, length("text"), MixtureConfig()))
    assert Counter((row["doc_id"], row["text"]) for row in result) == {
        row[:2]: 1 for row in rows if row[1]
    }
    assert all(
        (row["epoch"], row["tokens_taken"]) == (0, len(row["text"])) for row in result
    )
    assert_extra_columns_preserved(result)


def test_token_counts_match_tiktoken(spark):
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILENAME)
        .read_bytes()
        .splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    docs = documents(
        spark,
        [
            *edge_case_documents(),
            (1, "it's  <|endoftext|> \n\n" * 2000),
            (2, "z" * 300_000),
        ],
    )
    for doc_id, text, n_tokens in collect_tuples(
        docs.select("doc_id", "text", token_count(spark))
    ):
        assert (
            0 < n_tokens <= len(text)
            if doc_id == 2
            else n_tokens == len(encoding.encode_ordinary(text or ""))
        )


def test_rejects_invalid_mixture_configs():
    for settings in (
        {"weights": {("a",): -1}},
        {"weights": {tuple("abcd"): 1}},
        {"max_epochs": float("inf")},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(**settings)
