"""Toxicity scoring with a factorization machine over hashed text terms.

Unlike a linear model, it can learn that two terms are toxic only in combination, such as an insult and the name of a
group. Terms are words and their stems, so the model generalizes to inflections absent from the labelled data. Features
are binary and not normalized by length, so an insult has the same weight in a long text as in a short one. The model
is trained on a bounded sample and then scores all texts in a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, size, xxhash64

from tillhouse.llm.arrays import (
    hash_strings,
    build_list_array,
    map_text_batches,
    concat_ranges,
    mix64,
    split_words,
    value_counts,
)
from tillhouse.llm.corpus import document_key
from tillhouse.llm.factorization import FactorizationMachine, fit_factorization_machine
from tillhouse.session import scratch_table

TERM_HASH_BITS = 31
MIN_DOCUMENT_FREQUENCY = 2

# Approximate stems with fixed-length prefixes, which avoids language-specific stemming rules.
STEM_LENGTHS = (4, 6)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the training sample and the model.

    Documents are sampled whole, by hash: at most ``max_rows`` in total, at most half that many per label, and at most
    ``max_cells`` distinct (document, term) pairs. The model keeps the ``max_terms`` most informative terms, each with
    ``rank`` latent factors.
    """

    max_rows: int = 20_000
    max_cells: int = 8_000_000
    max_terms: int = 2048
    rank: int = 8
    penalty: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of term hashes in ascending order, and the factorization machine that uses them as features."""

    terms: np.ndarray
    machine: FactorizationMachine


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    An id with conflicting labels is treated as toxic, duplicate rows count once, and null ids and labels are ignored.
    If either class is missing from the sample, the model is constant and predicts the sample's share of toxic
    documents. When the classes are downsampled at different rates, a prior correction (King and Zeng, 2001) keeps
    scores comparable regardless of the number of labels.
    """
    deduplicated_labels = scratch_table(
        labels.filter(col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    rows, terms, is_toxic = _sample_training_data(docs, deduplicated_labels, config)
    if is_toxic.all() or not is_toxic.any():
        constant_model = FactorizationMachine(
            np.inf if is_toxic.any() else -np.inf, np.zeros(0), np.zeros((0, 0))
        )
        return ToxicityModel(np.zeros(0, np.int32), constant_model)
    vocabulary, log_ratios = _select_features(
        terms, is_toxic[rows], is_toxic, config.max_terms
    )
    in_vocabulary, features = _lookup_terms(vocabulary, terms)
    # As in the adaptive lasso, terms that are much more frequent in one class get a smaller penalty.
    penalties = config.penalty / np.maximum(np.abs(log_ratios), 0.25)
    machine = fit_factorization_machine(
        rows[in_vocabulary], features, is_toxic.astype(float), penalties, config.rank
    )
    class_counts = deduplicated_labels.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    toxic_downsampling, non_toxic_downsampling = (
        max(n / (config.max_rows // 2), 1) for n in class_counts
    )
    return ToxicityModel(
        vocabulary,
        replace(
            machine,
            bias=machine.bias + np.log(toxic_downsampling / non_toxic_downsampling),
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] and ``predicted``, which is 1 if ``score`` >= 0.5. Null text is scored as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        rows, terms = _extract_term_hashes(texts)
        in_vocabulary, features = _lookup_terms(model.terms, terms)
        return pa.array(
            model.machine.probabilities(rows[in_vocabulary], features, len(texts))
        )

    scored = docs.withColumn("score", map_text_batches(score_batch, "double"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _extract_term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, term hash) pairs as two parallel arrays."""
    rows, words = split_words(texts)
    term_counts, hashes = _hash_word_terms(words.dictionary)
    word_ids = words.indices.to_numpy()
    hashes = (hashes >> np.uint64(64 - TERM_HASH_BITS)).astype(np.int64)
    terms = hashes[
        concat_ranges(
            (np.cumsum(term_counts) - term_counts)[word_ids], term_counts[word_ids]
        )
    ]
    packed_pairs, _ = value_counts(
        np.repeat(rows, term_counts[word_ids]) << TERM_HASH_BITS | terms
    )
    return packed_pairs >> TERM_HASH_BITS, (
        packed_pairs & ((1 << TERM_HASH_BITS) - 1)
    ).astype(np.int32)


def _hash_word_terms(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the term count per word and the term hashes, one for each alphanumeric token and each of its stems."""
    token_lists = pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+")
    tokens = token_lists.flatten()
    parent_indices = pc.list_parent_indices(token_lists).to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    word_ids = [parent_indices[lengths > 0]]
    hashes = [hash_strings(tokens.filter(lengths > 0))]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            tokens.filter(lengths >= stem_length), 0, stem_length
        ).dictionary_encode()
        word_ids.append(parent_indices[lengths >= stem_length])
        hashes.append(mix64(hash_strings(stems.dictionary))[stems.indices.to_numpy()])
    word_ids = np.concatenate(word_ids)
    return (
        np.bincount(word_ids, minlength=len(words)),
        np.concatenate(hashes)[np.argsort(word_ids, kind="stable")],
    )


def _lookup_terms(
    vocabulary: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the terms found in the vocabulary, and the vocabulary indices of those terms."""
    indices = pc.index_in(terms, pa.array(vocabulary))
    return indices.is_valid().to_numpy(False), indices.drop_null().to_numpy()


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample documents and return their (row index, term hash) pairs and the label of each row."""
    toxic, non_toxic = (
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(config.max_rows // 2)
        for label in (True, False)
    )
    terms = map_text_batches(
        lambda texts: build_list_array(*_extract_term_hashes(texts), len(texts)),
        "array<int>",
    )
    candidates = scratch_table(
        docs.select("doc_id", "text")
        .join(broadcast(toxic.union(non_toxic)), "doc_id")
        .select(xxhash64(document_key()).alias("draw"), "toxic", terms.alias("terms"))
        .dropDuplicates(["draw"])
    )
    doc_sizes = (
        candidates.select("draw", size("terms").alias("size"))
        .orderBy("draw")
        .limit(config.max_rows)
        .toArrow()
    )
    sample_keys = doc_sizes["draw"].to_numpy()[
        np.cumsum(doc_sizes["size"].to_numpy()) <= config.max_cells
    ]
    sample = (
        candidates.filter(
            col("draw") <= (int(sample_keys[-1]) if len(sample_keys) else None)
        )
        .toArrow()
        .sort_by("draw")
    )
    rows = np.repeat(
        np.arange(len(sample), dtype=np.int32),
        pc.list_value_length(sample["terms"]).to_numpy(),
    )
    return (
        rows,
        pc.list_flatten(sample["terms"]).to_numpy(),
        sample["toxic"].to_numpy().astype(bool),
    )


def _select_features(
    terms: np.ndarray, in_toxic_doc: np.ndarray, is_toxic: np.ndarray, max_terms: int
) -> tuple[np.ndarray, ...]:
    """Return the selected terms and the log ratio of each term's frequency in toxic versus non-toxic documents.

    Half of ``max_terms`` are selected by the chi-squared statistic. The rest are the most frequent remaining terms,
    because a term that is uninformative alone may still matter in pairwise interactions.
    """
    unique_terms, doc_freq = value_counts(terms)
    unique_terms = unique_terms[doc_freq >= MIN_DOCUMENT_FREQUENCY]
    doc_freq = doc_freq[doc_freq >= MIN_DOCUMENT_FREQUENCY]
    toxic_freq = np.bincount(
        _lookup_terms(unique_terms, terms[in_toxic_doc])[1], minlength=len(unique_terms)
    )
    toxic_rate = is_toxic.mean()
    top_by_chi2 = np.argsort(
        -np.square(toxic_freq - toxic_rate * doc_freq) / doc_freq, kind="stable"
    )[: max_terms // 2]
    priority = doc_freq.copy()
    priority[top_by_chi2] = len(is_toxic) + 1
    selected = np.sort(np.argsort(-priority, kind="stable")[:max_terms])
    return (
        unique_terms[selected],
        np.log(
            (toxic_freq / toxic_rate + 1)
            / ((doc_freq - toxic_freq) / (1 - toxic_rate) + 1)
        )[selected],
    )
