"""Test the corpus queries against reference SQL, where an equivalent exists, and on empty tables."""

import pytest

from tests.llm.support import query_corpus
from tests.support import assert_same_rows, collect_dicts
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main
from tillhouse.plain_sql import statement
from tillhouse.session import run_concurrently


@pytest.mark.parametrize(
    ("query", "corpus"),
    [
        (queries.document_quality, "sample_corpus"),
        (queries.document_quality, "odd_corpus"),
        (queries.archived_pages, "sample_corpus"),
        (queries.archived_pages, "odd_corpus"),
        (queries.document_groups, "sample_corpus"),
    ],
)
def test_query_matches_reference_sql(spark, request, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_same_rows(
        collect_dicts(query(spark, corpus_dir)),
        query_corpus(corpus_dir, statement(query.__name__)),
    )


def test_empty_tables_return_empty_results(spark, empty_corpus):
    jobs = [
        lambda query=query: collect_dicts(query(spark, empty_corpus))
        for query in queries.QUERIES
    ]
    assert not any(run_concurrently(spark, jobs))


def test_cli_writes_result_as_parquet(spark, tmp_path, odd_corpus):
    main(["document_quality", odd_corpus, f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(
        query_corpus(odd_corpus, "FROM documents")
    )
