"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training takes one pass, with counts pre-aggregated per partition. Prediction takes one pass against the broadcast
log-probability matrix. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, when

from tillhouse.llm.arrays import (
    PAD_CHAR,
    CharacterStream,
    map_text_batches,
    iter_batch_slices,
    value_counts,
)
from tillhouse.llm.corpus import unique_column_name, text_or_empty

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
NUM_BUCKETS = 1 << BUCKET_BITS

# Limits the collected and broadcast model matrix to 64 MiB.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log-probabilities of each n-gram hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def train_language_model(train_df: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the n-gram counts of rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate rows are counted each time. If no rows qualify, the model has no languages. Raises ``ValueError`` if
    there are more than ``MAX_LANGUAGES`` languages.
    """
    train_df = train_df.filter(
        col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}")
    )
    doc_counts = dict(train_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    languages = sorted(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * NUM_BUCKETS, np.int64)
        for batch in batches:
            labels = np.array(
                [languages.index(lang) for lang in batch["lang"].to_pylist()]
            )
            for rows in iter_batch_slices(batch["text"]):
                for cells, counts in _ngram_counts(batch["text"][rows], labels[rows]):
                    totals[cells] += counts
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals[cells]})

    texts = train_df.select("lang", make_valid_utf8(text_or_empty()).alias("text"))
    summed = (
        texts.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), NUM_BUCKETS))
    counts.flat[summed["cell"].to_numpy()] = summed["n"].to_numpy()

    # Scale smoothing by each language's n-gram total so an unseen n-gram has the same probability in all of them.
    lang_totals = counts.sum(axis=1, keepdims=True)
    probabilities = counts / np.maximum(lang_totals, 1) + smoothing * len(
        languages
    ) / max(lang_totals.sum(), 1)
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    priors = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(
        languages,
        np.log(priors / priors.sum()),
        np.log(probabilities).astype(np.float32),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language ``lang_pred`` and its probability ``score``, breaking ties by language name.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    """
    pred_col = unique_column_name(docs, "_guess")
    output_cols = {"lang_pred": col(pred_col)["lang"], "score": col(pred_col)["score"]}
    return (
        _with_prediction(docs, model, pred_col).withColumns(output_cols).drop(pred_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: all) and scores at least ``min_score``.

    A null ``lang`` is filled with the prediction.
    """
    pred_col = unique_column_name(docs, "_guess")
    pred = col(pred_col)
    is_allowed = pred["lang"].isin(model.languages if wanted is None else wanted) & (
        pred["lang"] != UNDETERMINED
    )
    filtered_df = _with_prediction(docs, model, pred_col).filter(
        is_allowed & (pred["score"] >= min_score)
    )
    return filtered_df.withColumn("lang", coalesce("lang", pred["lang"])).drop(pred_col)


def _with_prediction(
    docs: DataFrame, model: LanguageModel, output_col: str
) -> DataFrame:
    undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn(output_col, undetermined)
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    languages = model.languages
    log_priors = model.log_priors

    def predict(texts: pa.Array) -> pa.Array:
        # Each character is counted once per n-gram length, so rescale the log-likelihood to avoid overconfidence.
        logits = (
            _log_likelihoods(texts, log_probs_bc.value) / MAX_NGRAM_LENGTH + log_priors
        )
        score = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages).take(logits.argmax(axis=1)), score], ["lang", "score"]
        )

    prediction = map_text_batches(predict, "lang string, score double")
    return docs.withColumn(
        output_col,
        when(text_or_empty().rlike(r"\p{L}"), prediction).otherwise(undetermined),
    )


def _log_likelihoods(texts: pa.Array, log_probabilities: np.ndarray) -> np.ndarray:
    """Multiply the sparse matrix of per-text n-gram counts by the model's dense log-probability matrix."""
    totals = np.zeros((len(texts), len(log_probabilities)))
    for cells, counts in _ngram_counts(texts, np.arange(len(texts))):
        rows = (cells >> BUCKET_BITS).astype(np.intp)
        buckets = (cells & (NUM_BUCKETS - 1)).astype(np.intp)
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        for lang_index, weights in enumerate(log_probabilities):
            totals[rows[row_starts], lang_index] += np.add.reduceat(
                weights.take(buckets) * counts, row_starts
            )
    return totals


def _ngram_counts(
    texts: pa.Array, group_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each character block's sorted cell indices (``group_id * NUM_BUCKETS + bucket``) and their counts."""
    overlap = MAX_NGRAM_LENGTH - 1
    stream = CharacterStream(texts, margin=overlap)
    for start, codes in stream.blocks(_normalize_char, overlap=overlap):
        size = len(codes) - overlap
        base_cell = np.repeat(
            (group_ids * NUM_BUCKETS).astype(np.uint32),
            np.diff(stream.starts.clip(start, start + size)),
        )
        ngrams, cells = np.zeros(size, np.uint32), []
        for offset in range(MAX_NGRAM_LENGTH):
            ngrams = ngrams * np.uint32(0x01000193) + codes[offset : offset + size]
            buckets = (ngrams + np.uint32(offset << 24)) * np.uint32(
                0x9E3779B1
            ) >> np.uint32(32 - BUCKET_BITS)
            cells.append((base_cell + buckets)[ngrams != 0])
        yield value_counts(np.concatenate(cells))


def _normalize_char(character: str) -> str:
    return character.lower()[0] if character.isalpha() else PAD_CHAR
