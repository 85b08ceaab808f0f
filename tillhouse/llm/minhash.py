"""Word shingling and MinHash signatures using one-permutation hashing with optimal densification."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import hash_strings, concat_ranges, mix64, split_words

_EMPTY_BIN = np.iinfo(np.uint64).max


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each text's distinct word shingles, ignoring ASCII case.

    A text with fewer than ``shingle_size`` words produces a single shingle, and a text with no words produces none.
    """
    rows, words = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(rows, minlength=len(texts))
    # Zero-pad between texts so that a short text still fills a whole shingle.
    padded = np.zeros(len(rows) + len(texts) * shingle_size, np.uint64)
    padded[np.arange(len(rows)) + rows * shingle_size] = hash_strings(words.dictionary)[
        words.indices.to_numpy()
    ]

    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = concat_ranges(
        np.cumsum(n_words + shingle_size) - n_words - shingle_size, n_shingles
    )
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(shingles + padded[starts + offset])

    for row_shingles in np.split(shingles, np.cumsum(n_shingles)):
        row_shingles.sort()
    rows = np.repeat(np.arange(len(texts)), n_shingles)
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_first], shingles[is_first]


def compute_signatures(
    rows: np.ndarray, shingles: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    """Compute a MinHash signature of ``n_bins`` values for each shingle set.

    Two sets agree on each value with probability equal to their Jaccard similarity. The shingle hash acts as the
    single permutation: it assigns shingles to bins, and each bin keeps its minimum (Li, Owen and Zhang, 2012). Each
    empty bin probes the others in its own random order, which is the same for all sets, and copies the first
    originally non-empty bin (Shrivastava, 2017).
    """
    bins = np.full(n_rows * n_bins, _EMPTY_BIN)
    np.minimum.at(
        bins, rows * n_bins + (shingles % np.uint64(n_bins)).astype(np.int64), shingles
    )
    bins = bins.reshape(n_rows, n_bins)

    signatures = bins.copy()
    is_filled = bins != _EMPTY_BIN
    pending_rows, pending_bins = np.nonzero(
        ~is_filled & is_filled.any(axis=1, keepdims=True)
    )
    probe_order = (
        mix64(np.arange(1, n_bins**2 + 1, dtype=np.uint64))
        .reshape(n_bins, n_bins)
        .argsort(axis=0)
    )
    for probe in probe_order:
        if not len(pending_rows):
            break
        signatures[pending_rows, pending_bins] = copied = bins[
            pending_rows, probe[pending_bins]
        ]
        pending_rows = pending_rows[copied == _EMPTY_BIN]
        pending_bins = pending_bins[copied == _EMPTY_BIN]
    return signatures


def compute_lsh_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket per band for each signature, computed by hashing the band's index and values."""
    buckets = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        buckets = mix64(buckets + values)
    return buckets
