"""Corpus directory fixtures for end-to-end query tests."""

import os

import pytest

from tests.llm.support import FULL_DOCUMENTS_SCHEMA, edge_case_documents, generate_text
from tests.support import create_df

TABLE_SCHEMAS = {
    "documents": FULL_DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


@pytest.fixture(scope="session")
def write_corpus(spark, tmp_path_factory):
    """Return a function that writes the given tables to a new directory. Omitted tables are written empty."""

    def write(**tables):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in TABLE_SCHEMAS.items():
            create_df(spark, schema, tables.get(name, [])).write.parquet(
                f"{corpus_dir}/{name}.parquet"
            )
        return str(corpus_dir)

    return write


@pytest.fixture(scope="session")
def sample_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def empty_corpus(write_corpus):
    return write_corpus()


@pytest.fixture(scope="session")
def odd_corpus(write_corpus):
    repetitive_text = f"{generate_text(1, 9)}\n" * 3 + generate_text(2, 30) + " ha" * 9
    doc_rows = [
        *edge_case_documents(),
        (1, repetitive_text),
        (2, "- a...\n- a...\n\n\n* B…\r\n#|<>"),
        (3, "the " * 8),
        (4, "of " * 9),
    ]
    html, large_html = "<p>é</p>" * 20, "ü" * 70_000
    pages = [
        (1, "http://a.example/", None),
        (2, None, ""),
        (3, "x\r\nWARC-Type: forged", "x" * 99),
        (4, "u", "x" * 99),
    ]
    pages += [
        (7, "u", html),
        (5, "v", html),
        (5, "v", html),
        (None, "w", html),
        (8, "u", large_html),
        (9, "u", large_html),
    ]
    pages += [
        (10, "u", "é" * 50),
        (11, "u", "é" * 50),
        (12, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (4, "u", "x" * 99),
    ]
    return write_corpus(
        documents=[(*row, "en", None, None) for row in doc_rows], pages=pages
    )
