"""Corpus table access and the definitions shared by all operators: words, document keys and the holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.session import configure_session

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NUM_FOLDS = 5


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    configure_session(spark)
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column cast to string, with nulls replaced by the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even with duplicate ids. It sorts by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id,
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    df: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``results``, which must be unique on its ``key`` column.

    Result columns replace input columns of the same name. Skewed keys are split across multiple tasks.
    """
    key_col = unique_column_name(df, "_key")
    keyed_df = df.withColumn(key_col, key).drop(
        *(column for column in results.columns if column != "key")
    )
    return join_lookup(
        keyed_df, results.withColumnRenamed("key", key_col), [key_col], how
    ).drop(key_col)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deterministically keep one row per key. Rows with the same key must have the same text.

    Each input task deduplicates before the shuffle, so a skewed key does not send all of its rows to one task.
    """
    sort_cols = [
        "`{}`".format(name.replace("`", "``")) for name in df.columns if name != "text"
    ]
    rank_col = unique_column_name(df, "_place")
    window = Window.partitionBy(key).orderBy(struct(*sort_cols).cast("string"))
    return (
        df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
