"""Build a training mixture from raw documents: language ID, line dedup, near dedup, decontamination and mixing.

Each stage takes the session, the previous stage's output and the corpus directory. Every stage except the last
preserves its input columns: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and any extra columns, regardless
of name. All columns are nullable, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language import filter_by_language
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.queries import corpus_language_model, sample_default_mixture
from tillhouse.session import configure_session, scratch_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep non-null texts confidently classified as one of the corpus's labelled languages; fill in null ``lang``."""
    return filter_by_language(docs, corpus_language_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line runs and drop documents that contain nothing else.

    Null texts and duplicate rows are kept.
    """
    configure_session(spark)
    return drop_repeated_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per group of near duplicates or duplicate rows. Empty texts are kept."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, including their duplicate rows. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default mixture, returning one row per document and epoch.

    Duplicate rows count once, and empty texts are dropped.
    """
    configure_session(spark)
    return sample_default_mixture(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
