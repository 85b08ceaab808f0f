"""Test the pipeline end to end on a corpus that contains rows for each stage to remove."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    FULL_DOCUMENTS_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import collect_dicts
from tillhouse.session import scratch_table

FOOTER = generate_text("footer", 60)
ITEM = generate_text("item", 30)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 120, lang), lang, f"src{doc_id % 20}")
    for doc_id, lang in enumerate(["en", "de"] * 20)
]
DIRTY_ROWS = [
    (100, "0123 4567", "en", "src1"),
    (101, f"{generate_text(101, 50)}\n{FOOTER}", None, None),
    (102, f"{generate_text(102, 50)}\n{FOOTER}", "en", "src1"),
    (103, CLEAN_ROWS[0][1], "en", "src1"),
    (104, f"{CLEAN_ROWS[2][1]} and more", "en", "src1"),
    (105, f"{generate_text(105, 50)} {ITEM.upper()}", "en", "src1"),
]
ROWS = [(*row, len(row[1])) for row in CLEAN_ROWS + DIRTY_ROWS]


@pytest.fixture(scope="module")
def corpus(write_corpus):
    return write_corpus(documents=ROWS, benchmark=[(1, ITEM)])


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, corpus):
    edge_case_rows = [
        (*row, None, None, None)
        for row in edge_case_documents()
        if row[0] not in (906, -5_000_000_000)
    ]
    docs = documents(spark, ROWS + edge_case_rows, FULL_DOCUMENTS_SCHEMA)
    remaining_ids = {row[0] for row in ROWS + edge_case_rows}
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = scratch_table(stage(spark, docs, corpus))
        rows = collect_dicts(docs)
        assert docs.dtypes == input_dtypes
        assert_extra_columns_preserved(rows)
        dropped_ids[name], remaining_ids = remaining_ids - {
            row["doc_id"] for row in rows
        }, {row["doc_id"] for row in rows}
    assert dropped_ids == {
        "language_id": {100, 900, 901, 902, 907},
        "line_dedup": {103, 904},
        "near_dedup": {104},
        "decontamination": {105},
    }
    rows_by_id = {row["doc_id"]: row for row in rows}
    remaining_docs = {(row["doc_id"], row["text"]) for row in rows}
    assert (
        len(remaining_docs) == len(rows)
        and rows_by_id[101]["text"].endswith(FOOTER)
        and rows_by_id[101]["lang"] == "en"
    )
    assert (rows_by_id[102]["text"], rows_by_id[102]["n_chars"]) == (
        generate_text(102, 50),
        len(generate_text(102, 50)),
    )

    mixture_rows = collect_dicts(corpus_pipeline.mix(spark, docs, corpus))
    assert (
        mixture_rows
        and {(row["doc_id"], row["text"]) for row in mixture_rows} <= remaining_docs
    )
    assert {row["epoch"] for row in mixture_rows} == {0, 1}


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert result.isEmpty() and result.columns[5:] == [
        "domain",
        "epoch",
        "n_tokens",
        "tokens_taken",
    ]
