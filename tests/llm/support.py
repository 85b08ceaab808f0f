"""Helpers for building and querying small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
FULL_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th ing er ou ble sh tion wh ea".split(),
    "de": "sch keit ung ö ü ein ver lich pf".split(),
    "ru": "ов ни ст ра по ен ко ть ый".split(),
}

# Names that collide with the operators' temporary columns, plus two that need careful quoting.
CONFLICTING_COLUMNS = (
    "key _key _key_ _place _guess _verdict _runs _digest _first_id digest node component sequence index count path "
    "_removed words lines rank first size terms toxic payload target at a.b c`d"
).split()


def generate_text(seed, n_words, lang="en"):
    """Generate deterministic synthetic text. Texts with different seeds have no phrases in common."""
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def edge_case_documents():
    """Return rows covering null and duplicate ids; null, empty, blank and very long texts; and duplicate rows."""
    duplicate_text = generate_text("twice", 40)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\r\n"),
        (None, generate_text("unnamed", 30)),
        (None, None),
        (903, duplicate_text),
        (903, duplicate_text),
        (903, generate_text("same id", 40)),
        (904, duplicate_text),
        (905, "\n".join(generate_text(f"long{line}", 60) for line in range(600))),
        (906, "😀 İstanbul ǅ \x00 ß x y"),
        (907, "12345 67890 ..."),
        (-5_000_000_000, "x"),
    ]


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a multi-partition DataFrame from the rows, with ``CONFLICTING_COLUMNS`` added as extra columns."""
    df = create_df(spark, schema, rows)
    extra_columns = [
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.repartition(3).select("*", *extra_columns)


def assert_extra_columns_preserved(rows):
    """Assert that ``rows`` is non-empty and every row has its original value in all ``CONFLICTING_COLUMNS``."""
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def query_corpus(corpus_dir, sql):
    """Run a DuckDB query against a corpus directory and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table_path in (
            Path(corpus_dir, f"{name}.parquet")
            for name in ("documents", "labels", "benchmark", "pages")
        ):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]
