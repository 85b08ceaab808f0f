"""Test the q-gram filter and banded alignment against full alignment, using synthetic corrupted passages."""

import random
import re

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
from tests.support import collect_dicts, create_df, sort_nulls_first, collect_tuples
from tillhouse.llm import arrays, decontamination
from tillhouse.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.queries import document_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_edit_distance(passage, text):
    text_chars = np.array(list(text))
    columns = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for char in passage:
        dp_row = np.concatenate(
            [
                dp_row[:1] + 1,
                np.minimum(dp_row[1:] + 1, dp_row[:-1] + (text_chars != char)),
            ]
        )
        dp_row = np.minimum.accumulate(dp_row - columns) + columns
    return dp_row.min()


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "z", "z" + text[position]])
            + text[position + 1 :]
        )
    return re.sub(" +", " ", text)


@pytest.mark.parametrize("cramped", [False, True])
def test_finds_exactly_the_passages_within_edit_budget(spark, monkeypatch, cramped):
    if cramped:  # Use tiny block, shard and batch sizes to exercise their boundaries.
        monkeypatch.setattr(arrays, "BLOCK_CHARACTERS", 61)
        for name, value in {
            "SHARD_PASSAGES": 4,
            "HITS_AT_ONCE": 16,
            "ALIGNMENTS_AT_ONCE": 2,
        }.items():
            monkeypatch.setattr(decontamination, name, value)
    rng = random.Random(5)
    items = [
        generate_text(f"item{length}", 20)[:length].strip()
        for length in (24, 35, 50, 66, 79, 80)
    ]
    corrupted_passages = [
        apply_random_edits(rng, rng.choice(items), rng.randrange(11))
        for _ in range(200)
    ]
    texts = [
        generate_text(n, rng.choice([0, 9])) + passage + generate_text(-n, n % 3)
        for n, passage in enumerate(corrupted_passages)
    ]
    expected = [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := min_edit_distance(item, text)) <= MatchConfig().edits(len(item))
    ]
    matches = find_contamination(
        documents(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
    )
    assert (
        collect_tuples(matches, "doc_id", "item_id", "edits") == expected
        and 80 < len(expected) < 180
    )


def test_locates_full_and_partial_matches_ignoring_case_and_punctuation(spark):
    item = generate_text("item", 60, "de")
    reformatted_item = "!! ".join(item.upper().split())
    rows = [
        (1, f"😀 {generate_text(1, 40_000)} <{reformatted_item}> end"),
        (2, f"{generate_text(2, 9)} {item[130:235]}"),
        (3, item[:60]),
    ]
    matches = find_contamination(
        create_df(spark, DOCUMENTS_SCHEMA, rows),
        create_df(spark, BENCHMARK_SCHEMA, [(7, item)]),
    )
    (_, start, end), (second_doc_id, _, _) = collect_tuples(
        matches, "doc_id", "start", "end"
    )
    assert rows[0][1][start:end] == reformatted_item and second_doc_id == 2


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    item = generate_text("item", 30)
    items = [
        (1, item),
        (1, item),
        (None, generate_text("unnamed item", 15)),
        (2, None),
        (3, ""),
        (4, "x"),
        (5, "a" * 200),
    ]
    contaminated_rows = [
        (903, item),
        (None, item),
        (8, item),
        (8, item),
        (9, generate_text("unnamed item", 15)),
        (10, "a" * 30_000),
    ]
    result = collect_dicts(
        drop_contaminated(
            documents(spark, edge_case_documents() + contaminated_rows),
            create_df(spark, BENCHMARK_SCHEMA, items),
        )
    )
    assert sort_nulls_first(
        (row["doc_id"], row["text"]) for row in result
    ) == sort_nulls_first(edge_case_documents())
    assert_extra_columns_preserved(result)
    assert drop_contaminated(
        documents(spark, contaminated_rows), create_df(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(contaminated_rows)


def test_flags_all_verbatim_matches_and_at_most_one_other_document(
    spark, sample_corpus
):
    verbatim_sql = "SELECT doc_id FROM documents JOIN benchmark ON contains(lower(documents.text), lower(benchmark.text))"
    expected = {row["doc_id"] for row in query_corpus(sample_corpus, verbatim_sql)}
    flagged = {
        row["doc_id"]
        for row in collect_dicts(document_contamination(spark, sample_corpus))
        if row["contaminated"]
    }
    assert expected and expected <= flagged and len(flagged - expected) <= 1


def test_rejects_edit_budget_too_large_for_qgram_filter():
    with pytest.raises(ValueError, match="smaller q"):
        MatchConfig(edit_percent=20)
