"""Test suffix array construction and line deduplication against brute-force implementations."""

import random
from os.path import commonprefix

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import collect_dicts, create_df, sort_nulls_first, collect_tuples
from tillhouse.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from tillhouse.llm.suffix_array import build_suffix_array


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("doublings", "longest"), [(1, 9), (3, 70)])
def test_suffix_ranks_and_lcp_match_brute_force(spark, doublings, longest):
    rng = random.Random(6)
    pattern = rng.choices([-3, 0, 7], k=longest)
    sequences = [
        pattern,
        pattern,
        [*pattern[:-2], 9],
        [5, *pattern[1:-1], -9],
        [0] * longest,
        [0] * 8,
        [1, 2] * (longest // 2),
    ]
    sequences += [
        rng.choices([0, 7, None], [5, 5, 1], k=rng.randrange(9)) for _ in range(30)
    ]
    rows = [
        (sequence_id, index, symbol)
        for sequence_id, sequence in enumerate(sequences)
        for index, symbol in enumerate(sequence)
    ]
    rows = [row for row in rows if None not in row]

    def get_suffix(sequence_id, index):
        tail = [*sequences[sequence_id][index:], None]
        return tail[: tail.index(None)]

    sorted_suffixes = sorted(
        (get_suffix(sequence_id, index), sequence_id, index)
        for sequence_id, index, _ in rows
    )
    expected = [
        (
            rank,
            sequence_id,
            index,
            len(suffix),
            len(commonprefix([suffix, sorted_suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, sequence_id, index) in enumerate(sorted_suffixes)
    ]
    result = build_suffix_array(
        create_df(spark, "sequence int, index int, symbol bigint", rows), doublings
    )
    assert (
        collect_tuples(result, "rank", "sequence", "index", "length", "lcp") == expected
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 50), (1, 50)])
def test_removes_exactly_the_later_occurrences_of_repeated_runs(
    spark, min_lines, min_chars
):
    rng = random.Random(7)
    line_pool = [letter * length for letter in "abcd" for length in (1, 24, 26, 49, 50)]
    doc_lines = [
        rng.choices([*line_pool, f"own {doc_id}"], k=rng.randrange(1, 14))
        for doc_id in range(80)
    ]
    doc_lines += [doc_lines[3], [*doc_lines[5], "a"], ["b"] * 30]
    seen, expected = set(), []
    for doc_id, lines in enumerate(doc_lines):
        removed_indices = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed_indices.update(range(start, end))
                seen.add(run)
        expected.append(
            (
                doc_id,
                "\n".join(
                    line
                    for index, line in enumerate(lines)
                    if index not in removed_indices
                ),
                len(removed_indices),
            )
        )
    docs = documents(spark, enumerate(map("\n".join, doc_lines)))
    assert (
        collect_tuples(
            remove_repeated_lines(docs, min_lines, min_chars),
            "doc_id",
            "text",
            "n_removed_lines",
        )
        == expected
    )


def test_reports_maximal_run_with_its_first_occurrence(spark):
    run = "\n".join("abcdefghijkl")
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(2, f"x\n{run}\ny"), (1, f"u\nv\n{run}"), (3, run)]
    )
    columns = (
        "doc_id",
        "first_line",
        "n_lines",
        "copies",
        "original_doc_id",
        "original_line",
    )
    assert collect_tuples(find_repeated_runs(docs), *columns) == [
        (2, 1, 12, 3, 1, 2),
        (3, 0, 12, 3, 1, 2),
    ]


def test_handles_edge_case_rows_and_blank_lines(spark):
    shared_line = generate_text("shared", 12)
    rows = [
        *edge_case_documents(),
        (1, f"\n\n{shared_line}\n"),
        (2, f"\n\nown\n \n{shared_line}\n\n\nend\n"),
        (None, shared_line),
    ]
    changed_texts = {
        (904, generate_text("twice", 40)): "",
        rows[-2]: "\n\nown\n \nend\n",
        rows[-1]: "",
    }
    result = collect_dicts(remove_repeated_lines(documents(spark, rows)))
    expected = [
        (
            doc_id,
            changed_texts.get((doc_id, text), text),
            int((doc_id, text) in changed_texts),
        )
        for doc_id, text in rows
    ]
    assert sort_nulls_first(
        (row["doc_id"], row["text"], row["n_removed_lines"]) for row in result
    ) == sort_nulls_first(expected)
    assert_extra_columns_preserved(result)
