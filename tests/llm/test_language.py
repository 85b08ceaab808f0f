"""Test language identification: held-out accuracy, edge-case texts and invariance to block size."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    query_corpus,
)
from tests.support import collect_dicts, create_df, collect_tuples
from tillhouse.llm import arrays
from tillhouse.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tillhouse.llm.queries import document_languages

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (seed, generate_text(seed, 50, lang), lang)
    for lang in SYLLABLES
    for seed in range(10)
]
TRAINING_ROWS += [(50, "unlabelled", None), (51, None, "xx"), (52, "123", "xx")]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def test_held_out_accuracy(spark, sample_corpus):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in query_corpus(sample_corpus, "FROM documents")
    }
    result = collect_dicts(document_languages(spark, sample_corpus))
    assert sorted(row["doc_id"] for row in result) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in result
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in result
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_texts_without_letters_are_undetermined(spark, model):
    result = collect_dicts(
        identify_language(
            documents(spark, edge_case_documents()).withColumn("score", lit("old")),
            model,
        )
    )
    assert model.languages == sorted(SYLLABLES) and len(result) == len(
        edge_case_documents()
    )
    for row in result:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 1 / 3 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert_extra_columns_preserved(result)


def test_long_text_is_not_truncated(spark, model):
    docs = create_df(
        spark,
        LABELLED_SCHEMA,
        [(1, f"{generate_text(1, 30_000)} {generate_text(2, 50_000, 'ru')}", None)],
    )
    assert collect_tuples(identify_language(docs, model), "lang_pred") == [("ru",)]


def test_model_is_independent_of_block_and_batch_size(spark, model, monkeypatch):
    monkeypatch.setattr(arrays, "BLOCK_CHARACTERS", 53)
    monkeypatch.setattr(arrays, "BATCH_BYTES", 2000)
    retrained_model = train_language_model(
        create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS)
    )
    assert np.array_equal(retrained_model.log_probabilities, model.log_probabilities)


def test_filter_drops_low_confidence_and_unwanted_languages_and_fills_null_labels(
    spark, model
):
    rows = [
        (1, generate_text(20, 9), None),
        (2, generate_text(21, 9, "de"), "xx"),
        (3, "你好世界", "en"),
        (4, None, "en"),
    ]
    docs = documents(spark, rows, LABELLED_SCHEMA)
    assert collect_tuples(filter_by_language(docs, model), "doc_id", "lang") == [
        (1, "en"),
        (2, "xx"),
    ]
    assert collect_tuples(filter_by_language(docs, model, wanted=["de"]), "doc_id") == [
        (2,)
    ]


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = create_df(spark, LABELLED_SCHEMA, [(1, "some text", None)])
    assert collect_tuples(
        identify_language(docs, train_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0)]


def test_rejects_too_many_distinct_language_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        train_language_model(
            spark.range(300).selectExpr("'text' AS text", "string(id) AS lang")
        )
