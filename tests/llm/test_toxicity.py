"""Test toxicity scoring: held-out accuracy, pairwise feature interactions and edge cases. Toxic terms are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    query_corpus,
)
from tests.support import collect_dicts, create_df, collect_tuples
from tillhouse.llm.factorization import FactorizationMachine
from tillhouse.llm.queries import document_toxicity
from tillhouse.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_held_out_accuracy(spark, large_corpus):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in query_corpus(large_corpus, "FROM labels")
    }
    result = collect_dicts(document_toxicity(spark, large_corpus))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in result
    )
    held_out_rows = [
        row for row in result if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean(
            [row["predicted"] for row in held_out_rows if true_labels[row["doc_id"]]]
        )
        > 0.8
    )
    assert (
        np.mean(
            [
                row["predicted"]
                for row in held_out_rows
                if not true_labels[row["doc_id"]]
            ]
        )
        < 0.01
    )


def test_linear_time_formula_matches_pairwise_sum():
    rng = np.random.default_rng(3)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    active_features = [0, 2, 3, 5]
    interaction_sum = sum(
        model.factors[a] @ model.factors[b]
        for a in active_features
        for b in active_features
        if a < b
    )
    log_odds = np.array(
        [0.3 + model.weights[active_features].sum() + interaction_sum, 0.3]
    )
    assert model.probabilities(
        np.zeros(4, int), np.array(active_features), 2
    ) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_pairwise_interactions_that_linear_model_cannot(spark):
    rng = random.Random(4)
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(900)]
    texts = [
        f"{generate_text(n, 8)} {('Slimy', 'rusty')[a]} {('blorbs', 'zibs!')[b]}"
        for n, (a, b) in enumerate(cases)
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(a == b)) for doc_id, (a, b) in enumerate(cases[:700])],
    )

    def compute_accuracy(rank):
        model = train_toxicity_model(
            docs, labels, TrainingConfig(rank=rank, max_terms=256)
        )
        predictions = collect_tuples(
            score_toxicity(docs.filter("doc_id >= 700"), model), "doc_id", "predicted"
        )
        return np.mean(
            [
                predicted == (len(set(cases[doc_id])) == 1)
                for doc_id, predicted in predictions
            ]
        )

    assert compute_accuracy(rank=8) > 0.97 and compute_accuracy(rank=0) < 0.8


def test_detects_unseen_inflection_of_toxic_term(spark):
    suffixes = ["", "s", "ish", "ed"]
    rows = [
        (n, generate_text(n, 20) + f" grumblewort{suffixes[n // 4 % 4]}" * (n % 4 == 0))
        for n in range(200)
    ]
    labels = create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    )
    model = train_toxicity_model(create_df(spark, DOCUMENTS_SCHEMA, rows), labels)
    unseen_docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (1, f"{generate_text(300, 20)} Grumbleworting!"),
            (2, f"{generate_text(300, 20)} wording!"),
        ],
    )
    assert collect_tuples(
        score_toxicity(unseen_docs, model), "doc_id", "predicted"
    ) == [(1, 1), (2, 0)]


@pytest.mark.parametrize("max_rows", [200, 4000])
def test_score_is_calibrated_to_base_rate_regardless_of_downsampling(spark, max_rows):
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(doc_id, "all alike") for doc_id in range(2000)]
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(2000)],
    )
    model = train_toxicity_model(docs, labels, TrainingConfig(max_rows=max_rows))
    assert score_toxicity(docs, model).first()["score"] == pytest.approx(0.1, abs=0.02)


def test_handles_edge_case_rows_and_toxic_term_at_end_of_long_text(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 20) + " you" + ",GRUMBLEWORT" * (doc_id % 4 == 0),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (5000, 1), (900, 0), (903, 0)]
    docs = documents(
        spark,
        [
            *rows,
            *edge_case_documents(),
            (999, generate_text(999, 200_000) + " grumblewort"),
        ],
    )
    model = train_toxicity_model(
        docs, create_df(spark, LABELS_SCHEMA, labels), TrainingConfig(max_rows=120)
    )
    result = collect_dicts(score_toxicity(docs, model))
    assert len(result) == len(rows) + len(edge_case_documents()) + 1
    assert all(
        row["predicted"] == ("grumblewort" in (row["text"] or "").lower())
        for row in result
    )
    assert len({row["score"] for row in result if not row["text"]}) == 1
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(1, 0)], 0), ([(1, 1)], 1), ([(1, 0), (2, 1)], 0.5)],
)
def test_falls_back_to_base_rate_with_insufficient_training_data(spark, labels, score):
    docs = create_df(spark, DOCUMENTS_SCHEMA, [(1, "some text"), (2, None)])
    scored_docs = score_toxicity(
        docs, train_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))
    )
    assert [row["score"] for row in collect_dicts(scored_docs)] == pytest.approx(
        [score] * 2, abs=0.05
    )
