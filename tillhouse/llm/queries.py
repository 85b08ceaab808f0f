"""Queries that run each operator with its standard settings on the full tables of a corpus directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.llm.corpus import join_results, document_key, held_out, read_table
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.mixing import WILDCARD, MixtureConfig, mix_sources
from tillhouse.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tillhouse.llm.page_archive import archive_pages, index_pages
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.tokens import token_count
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tillhouse.llm.warc import read_archives
from tillhouse.session import create_scratch_dir

# Default mixture. Unlisted sources belong to the web domain, and unlisted languages have weight 1.
DOMAIN_SOURCES = {
    "books": ("src12", "src13", "src14"),
    "news": ("src15", "src16", "src17"),
    "science": ("src18", "src19"),
}
DEFAULT_MIXTURE = MixtureConfig(
    weights={
        ("web",): 45,
        ("books",): 25,
        ("news",): 15,
        ("science",): 15,
        (WILDCARD, "en"): 50,
        (WILDCARD, "de"): 17,
        (WILDCARD, "fr"): 17,
        (WILDCARD, "es"): 16,
    },
    max_epochs=2,
)


def mixed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sample a training set with the same token count as the corpus, using the default mixture weights."""
    return sample_default_mixture(read_table(spark, corpus_dir, "documents"))


def sample_default_mixture(docs: DataFrame) -> DataFrame:
    """Map each document's source to a ``domain`` and sample according to ``DEFAULT_MIXTURE``."""
    domain_cases = (
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    with_domains = docs.withColumn("domain", coalesce(*domain_cases, lit("web")))
    return mix_sources(with_domains, token_count(docs.sparkSession), DEFAULT_MIXTURE)


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, corpus_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def document_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    grouped = group_near_duplicates(
        read_table(spark, corpus_dir, "documents"), SimilarityConfig(shingle_words=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    return remove_repeated_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the quality rules, and which rules it fails."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_quality_rules(read_table(spark, corpus_dir, "documents"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def document_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark data and list the matching items and their positions."""
    docs = read_table(spark, corpus_dir, "documents")
    match_struct = struct("item_id", "start", "end", "edits", "n_passages")
    matches = find_contamination(docs, read_table(spark, corpus_dir, "benchmark"))
    matches_by_doc = matches.groupBy("key").agg(
        sort_array(collect_list(match_struct)).alias("leaks")
    )
    return join_results(docs, document_key(), matches_by_doc).select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        col("leaks").isNull().alias("kept"),
        coalesce(array_size("leaks"), lit(0)).cast("long").alias("n_items"),
        coalesce("leaks", array()).alias("leaks"),
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    predictions = identify_language(
        read_table(spark, corpus_dir, "documents"),
        corpus_language_model(spark, corpus_dir),
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def corpus_language_model(spark: SparkSession, corpus_dir: str) -> LanguageModel:
    """Train the language identification model on all documents that are not held out."""
    return train_language_model(
        read_table(spark, corpus_dir, "documents").filter(~held_out())
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = create_scratch_dir(spark, "archives")
    archive_pages(
        read_table(spark, corpus_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    return index_pages(read_archives(spark, archive_dir))


QUERIES = (
    mixed_documents,
    document_toxicity,
    document_groups,
    document_quality,
    document_contamination,
    deduplicated_lines,
    document_languages,
    archived_pages,
)
