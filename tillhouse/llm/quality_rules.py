"""Heuristic quality filtering: a table of thresholds compiled into a single projection of built-in Spark functions.

Requires no shuffle and no Python UDFs. The metrics follow Rae et al. (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.binding import let
from tillhouse.llm.corpus import WORD_PATTERN, unique_column_name, text_or_empty

REPEAT_WINDOW_WORDS = 8

# Always enforced, whatever the thresholds: minimum word count and maximum percentage of words in repeated n-grams.
BASE_MIN_WORDS = 20
BASE_MAX_REPEAT_PERCENT = 30

# The most common function words in English, German, French and Spanish. Other languages need their own list.
STOP_WORDS = (
    "a and are as at be by for from have in is it of on that the this to was with "
    "als auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au dans de du en est et la le les pas pour que qui sur un une "
    "con del el es las lo los no para por se una y"
).split()

COUNT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds for a metric in ``COUNT_METRICS`` or ``RATIO_METRICS``."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")

    def __post_init__(self):
        if self.measure not in (*COUNT_METRICS, *RATIO_METRICS):
            raise ValueError(f"There is no measure {self.measure}.")


THRESHOLDS = (
    Threshold("mean_word_length", at_least=3, at_most=10),
    Threshold("symbol_ratio", at_most=0.1),
    Threshold("letter_ratio", at_least=0.6),
    Threshold("capital_ratio", at_most=0.5),
    Threshold("stop_word_ratio", at_least=0.03),
    Threshold("dup_line_ratio", at_most=0.5),
    Threshold("bullet_line_ratio", at_most=0.9),
    Threshold("ellipsis_line_ratio", at_most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_METRICS`` columns, ``base_failed``, ``failed_rules`` (the out-of-range metrics) and ``kept``.

    Only lines containing a word are counted. Null or empty text has counts of 0 and fails the length check. A ratio
    with a zero denominator fails no rule. Rows are evaluated independently, so duplicate rows get the same result.
    """

    def evaluate_rules(counts: Column) -> Column:
        too_short = counts["n_words"] < BASE_MIN_WORDS
        base_failed = too_short | (
            100 * counts["n_repeat_words"] > BASE_MAX_REPEAT_PERCENT * counts["n_words"]
        )
        failures = array(
            *[_check_threshold(counts, threshold) for threshold in thresholds]
        ).cast("array<string>")
        failed_rules = array_compact(failures)
        return (
            counts.withField("base_failed", base_failed)
            .withField("failed_rules", failed_rules)
            .withField("kept", ~base_failed & (size(failed_rules) == 0))
        )

    result_col = unique_column_name(docs, "_verdict")
    fields = {
        name: col(result_col)[name]
        for name in (*COUNT_METRICS, "base_failed", "failed_rules", "kept")
    }
    evaluated = docs.withColumn(
        result_col, let(_compute_counts(text_or_empty(), stop_words), evaluate_rules)
    )
    return evaluated.withColumns(fields).drop(result_col)


def _check_threshold(counts: Column, threshold: Threshold) -> Column:
    if threshold.measure in RATIO_METRICS:
        value = try_divide(*(counts[name] for name in RATIO_METRICS[threshold.measure]))
    else:
        value = counts[threshold.measure]
    return when(
        ~value.between(threshold.at_least, threshold.at_most), threshold.measure
    )


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    # Matching against three case variants is much cheaper than lowercasing every word.
    case_variants = sorted(
        {
            to_case(word)
            for word in stop_words
            for to_case in (str.lower, str.capitalize, str.upper)
        }
    )

    def count_chars(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        word_chars = length(array_join(words, ""))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_letters": word_chars - count_chars(r"[^\p{L}\s]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(case_variants))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]"),
            "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*+\z"),
        }
        return struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_METRICS)
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. N-grams are only compared if there are duplicate hashes."""
    n_ngrams = size(words) - (REPEAT_WINDOW_WORDS - 1)

    def map_ngrams(func: Callable[[Column, Column], Column]) -> Column:
        starts = sequence(lit(1), n_ngrams)
        return transform(
            starts,
            lambda start: func(F.slice(words, start, REPEAT_WINDOW_WORDS), start),
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(ngrams, index - 1)["words"], get(ngrams, index + 1)["words"]
            )

        return sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(
                start - get(starts, i - 1), lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def to_struct(ngram: Column, start: Column) -> Column:
        return struct(array_join(ngram, " ").alias("words"), start.alias("start"))

    hashes = map_ngrams(lambda ngram, _: xxhash64(ngram))
    ngram_structs = map_ngrams(to_struct)
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(
                let(sort_array(ngram_structs), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
