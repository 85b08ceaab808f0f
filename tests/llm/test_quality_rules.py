"""Test the quality rules: counts against brute force, pass/fail results and the physical plan."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import collect_dicts, create_df, physical_plan, collect_tuples
from tillhouse.llm.corpus import WORD_PATTERN
from tillhouse.llm.quality_rules import Threshold, apply_quality_rules
from tillhouse.llm.queries import document_quality

GOOD_TEXT = " the ".join(generate_text(seed, 5) for seed in range(10))


def expected_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(2)
    fragments, weights = ["a ", "é ", "#\n", " \n", "\x0b", " "], [12, 8, 2, 1, 1, 1]
    rows = [
        (doc_id, "".join(rng.choices(fragments, weights, k=doc_id)))
        for doc_id in range(150)
    ] + edge_case_documents()
    result = collect_dicts(apply_quality_rules(documents(spark, rows)))
    assert (
        len(result) == len(rows)
        and sum(row["n_repeat_words"] > 0 for row in result) > 30
    )
    assert all(
        expected_counts(row["text"] or "").items() <= row.items() for row in result
    )
    assert not any(row["kept"] for row in result if row["base_failed"])
    assert_extra_columns_preserved(result)


def test_failed_rules_lists_the_violated_rule(spark):
    failing_texts = {
        "mean_word_length": GOOD_TEXT + "x" * 900,
        "symbol_ratio": GOOD_TEXT + "#" * 7,
        "letter_ratio": " ".join(
            f"{word} {i:05}" for i, word in enumerate(GOOD_TEXT.split())
        ),
        "capital_ratio": GOOD_TEXT.upper(),
        "stop_word_ratio": GOOD_TEXT.replace(" the ", " "),
        "dup_line_ratio": GOOD_TEXT + "\nagain" * 5,
        "bullet_line_ratio": "- " + GOOD_TEXT.replace(" the ", "\n- the "),
        "ellipsis_line_ratio": GOOD_TEXT + "...",
    }
    result = apply_quality_rules(
        create_df(
            spark, DOCUMENTS_SCHEMA, enumerate([GOOD_TEXT, *failing_texts.values()])
        )
    )
    expected = [
        (0, [], True),
        *(
            (doc_id, [rule], False)
            for doc_id, rule in enumerate(failing_texts, start=1)
        ),
    ]
    assert collect_tuples(result, "doc_id", "failed_rules", "kept") == expected


def test_thresholds_are_configurable_and_inclusive(spark):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n_words, generate_text(0, n_words)) for n_words in (19, 20, 30, 31)],
    )
    assert collect_tuples(
        apply_quality_rules(docs, [Threshold("n_words", 0, 30)]).filter("kept"),
        "doc_id",
    ) == [(20,), (30,)]
    assert apply_quality_rules(docs, [], []).filter("kept").count() == 3
    with pytest.raises(ValueError, match="no measure"):
        Threshold("charm")


def test_plan_has_no_shuffle_explode_or_python_udf(spark, sample_corpus):
    assert not re.search(
        "Exchange|Generate|Python|Arrow",
        physical_plan(document_quality(spark, sample_corpus)),
    )
