"""NumPy and Arrow helpers for vectorized word- and character-level processing of text batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh3_64_intdigest

from tillhouse.llm.corpus import text_or_empty

# Intermediate arrays are many times larger than the input text, so batches are kept small. Sizes don't affect results.
BATCH_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256
BLOCK_CHARACTERS = 1 << 17

PAD_CHAR = "\0"


def map_text_batches(
    batch_fn: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply ``batch_fn`` to small batches of the ``text`` column in an Arrow UDF, treating nulls as empty strings."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    batch_udf = arrow_udf(apply_in_batches, data_type).asNondeterministic()
    return batch_udf(make_valid_utf8(text_or_empty()))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices of about ``BATCH_BYTES`` each. A slice may exceed that size by one long text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // BATCH_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def build_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list for each of ``n_rows`` rows. The inputs must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    return np.unique(values, return_counts=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split on ASCII whitespace into row indices and words, dictionary-encoded to process each distinct word once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
        words.filter(non_empty).dictionary_encode(),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(strings),
    )


class CharacterStream:
    """A batch of concatenated texts, each with ``margin`` padding characters on both sides."""

    def __init__(self, texts: pa.Array, margin: int):
        padded = [
            PAD_CHAR * margin + text.replace(PAD_CHAR, " ") + PAD_CHAR * margin
            for text in texts.to_pylist()
        ]
        self.starts = np.cumsum([0, *map(len, padded)])
        self._characters = "".join(padded)

    def blocks(
        self, normalize_char: Callable[[str], str], overlap: int = 0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block's start offset and normalized code points, including the next ``overlap`` characters."""
        for start in range(0, len(self._characters) - overlap, BLOCK_CHARACTERS):
            yield start, to_code_points(
                self._characters[start : start + BLOCK_CHARACTERS + overlap],
                normalize_char,
            )


def to_code_points(text: str, normalize_char: Callable[[str], str]) -> np.ndarray:
    """Return the code points of ``text`` after applying ``normalize_char``, which must return a single character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup_table = np.bincount(code_points).astype(np.uint32)
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        ord(normalize_char(chr(code_point))) for code_point in distinct_code_points
    ]
    return lookup_table.take(code_points)
