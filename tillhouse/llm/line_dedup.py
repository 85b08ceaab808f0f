"""Deduplicate runs of lines across the corpus using a suffix array over line ids.

Suffixes that start with the same lines are adjacent in the suffix array. Each interval with a sufficient longest
common prefix (LCP) is one repeated run: its earliest member is the original, and the others are duplicates.

A *line* here is a non-blank line plus any blank lines after it, which are ignored in comparisons. Occurrences are
ordered by document id (nulls last), then by line number. Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.binding import let
from tillhouse.llm.corpus import (
    WORD_PATTERN,
    join_results,
    document_key,
    unique_column_name,
    text_or_empty,
)
from tillhouse.llm.suffix_array import build_suffix_array
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import with_preceding_aggregate
from tillhouse.session import scratch_table

# A run qualifies if it meets either threshold. Short headings can repeat by chance, so they are kept.
MIN_LINES = 3
MIN_CHARS = 50

_LINE_SPLIT_PATTERN = r"\n(?=[\x20\x09\x0B-\x0D]*+[^\n])"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove runs of lines from ``text`` that also start earlier in the corpus, and add ``n_removed_lines``.

    The first occurrence of a line is always kept. No rows are dropped: a full duplicate becomes an empty string,
    and texts with nothing to remove, including null and empty ones, are unchanged. Rows with the same id and text
    are treated as one document, not as duplicates of each other.
    """
    return _strip_repeated_runs(docs, "n_removed_lines", min_lines, min_chars)


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but keep the input columns and drop rows that lose all of their words.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    count_col = unique_column_name(docs, "_removed")
    unchanged = col(count_col) == 0
    deduped = _strip_repeated_runs(docs, count_col, min_lines, min_chars).filter(
        unchanged | col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", when(unchanged, col("n_chars")).otherwise(length("text"))
        )
    return deduped.drop(count_col)


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the duplicate occurrences of repeated runs, excluding those contained in another duplicate.

    Each row has the document's ``key`` and ``doc_id``, the run's zero-based ``first_line`` and ``n_lines``, its
    number of ``copies`` in the corpus, and the ``original_doc_id`` and ``original_line`` of its first occurrence.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    members = _lcp_intervals(
        build_suffix_array(_find_repeated_lines(docs, min_lines, min_chars)), min_lines
    )
    position = struct("sequence", "index")
    intervals = members.groupBy("depth", "interval").agg(
        F.min(when(col("lcp") >= col("depth"), col("lcp"))).alias("n_lines"),
        count("*").alias("copies"),
        F.min(position).alias("original"),
    )
    duplicates = join_lookup(
        members, intervals.filter("copies > 1"), ["depth", "interval"], "inner"
    )
    duplicates = duplicates.filter(position != col("original"))

    end = col("index") + col("n_lines")
    doc_window = Window.partitionBy("sequence").orderBy(
        "index", desc("n_lines"), "depth"
    )
    max_prev_end = coalesce(
        F.max(end).over(doc_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    maximal_runs = duplicates.withColumn("reached", max_prev_end).filter(
        end > col("reached")
    )
    return maximal_runs.select(
        col("sequence").alias("key"),
        col("sequence.doc_id").alias("doc_id"),
        col("index").alias("first_line"),
        "n_lines",
        "copies",
        col("original.sequence.doc_id").alias("original_doc_id"),
        col("original.index").alias("original_line"),
    )


def _strip_repeated_runs(
    docs: DataFrame, count_col: str, min_lines: int, min_chars: int
) -> DataFrame:
    runs_col = unique_column_name(docs, "_runs")
    span = struct(
        col("first_line").alias("start"),
        (col("first_line") + col("n_lines")).alias("end"),
    )
    runs = (
        find_repeated_runs(docs, min_lines, min_chars)
        .groupBy("key")
        .agg(sort_array(collect_list(span)).alias(runs_col))
    )

    def previous_end(index: Column) -> Column:
        return coalesce(get(runs_col, index - 1)["end"], lit(0))

    def remove_runs(lines: Column) -> Column:
        def slice_gap(start: Column, index: Column) -> Column:
            return F.slice(
                lines,
                previous_end(index) + 1,
                greatest(start - previous_end(index), lit(0)),
            )

        return array_join(
            flatten(
                transform(array_append(col(runs_col)["start"], size(lines)), slice_gap)
            ),
            "\n",
        )

    removed_counts = transform(
        runs_col, lambda run, i: run["end"] - greatest(run["start"], previous_end(i))
    )
    output_cols = {
        "text": when(col(runs_col).isNull(), col("text")).otherwise(
            let(_split_lines(), remove_runs)
        ),
        count_col: aggregate(
            coalesce(removed_counts, array()),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        ),
    }
    return (
        join_results(docs, document_key(), runs).withColumns(output_cols).drop(runs_col)
    )


def _split_lines() -> Column:
    return split(text_or_empty(), _LINE_SPLIT_PATTERN)


def _find_repeated_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Encode lines that occur more than once as symbols, with the minimum qualifying run length from each (``enough``).

    Unique lines can be omitted: the gap they leave terminates a repeated run just as the line itself would.
    """

    def fingerprint(line: Column) -> Column:
        # Use two hashes, since 64 bits would produce collisions across a trillion lines.
        hashes = xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        return when(
            line.rlike(WORD_PATTERN), struct(*hashes, length(line).alias("chars"))
        )

    fingerprints = transform(
        _split_lines(), lambda line: let(substring_index(line, "\n", 1), fingerprint)
    )
    lines = scratch_table(
        docs.select(document_key().alias("sequence"), fingerprints.alias("lines"))
        .dropDuplicates(["sequence"])
        .select("sequence", posexplode("lines").alias("index", "line"))
        .filter(col("line").isNotNull())
        .select("sequence", "index", "line.*")
    )
    repeated = lines.groupBy("high", "low").count().filter("count > 1")
    line_ids = scratch_table(
        repeated.select("high", "low", monotonically_increasing_id().alias("symbol"))
    )

    doc_window = Window.partitionBy("sequence").orderBy("index")
    run_chars = {
        n: F.sum("chars").over(doc_window.rowsBetween(0, n - 1))
        for n in range(1, min_lines)
    }
    min_run_length = coalesce(
        *(when(total >= min_chars, n) for n, total in run_chars.items()), lit(min_lines)
    )
    return lines.join(line_ids, ["high", "low"]).select(
        "sequence", "index", "symbol", min_run_length.alias("enough")
    )


def _lcp_intervals(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Label each suffix with the starting rank of the LCP ``interval`` that shares its first ``depth`` lines.

    Intervals deeper than ``min_lines`` are skipped, as they cover no additional lines. Interval sizes can be
    arbitrarily skewed, so the starting rank is forward-filled along the suffix array in evenly sized partitions.
    """
    depths = sequence("enough", least("length", lit(min_lines)))
    members = (
        suffixes.filter("enough <= length")
        .select("sequence", "index", "rank", "lcp", explode(depths).alias("depth"))
        .withColumn("opening", when(col("lcp") < col("depth"), col("rank")))
    )
    members = with_preceding_aggregate(
        members, ["depth"], ["rank"], F.max, "opening", "opened"
    )
    return members.select(
        "sequence",
        "index",
        "lcp",
        "depth",
        coalesce("opening", "opened").alias("interval"),
    )
