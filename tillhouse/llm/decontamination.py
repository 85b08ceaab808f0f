"""Detect benchmark contamination in a corpus, including reformatted or lightly edited passages.

Benchmark items are split into overlapping passages. By the q-gram lemma, a text within k edits of a passage of m
characters shares at least m + 1 - q(k + 1) of its q-grams, all on k + 1 adjacent diagonals. Shared q-grams are
therefore counted in overlapping bands of diagonals, and only bands that reach this threshold are aligned (Rasmussen,
Stoye and Myers, 2006). The filter has no false negatives.

The benchmark is indexed in shards of bounded size. Each shard is broadcast for one scan of the corpus, so matching
does not shuffle document text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, explode, inline

from tillhouse.llm.arrays import (
    PAD_CHAR,
    CharacterStream,
    to_code_points,
    build_list_array,
    map_text_batches,
    concat_ranges,
    value_counts,
)
from tillhouse.llm.corpus import join_results, document_key
from tillhouse.operators.ordered import with_global_row_number
from tillhouse.operators.records import union_all
from tillhouse.session import scratch_table

# These only limit memory use: the index size (at most 50 MB) and the batch sizes for q-gram hits and alignments.
SHARD_PASSAGES = 25_000
HITS_AT_ONCE = 1 << 20
ALIGNMENTS_AT_ONCE = 1 << 12

_MATCH_FIELDS = ("passage", "start", "end", "edits")


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings. A passage matches if it occurs with at most ``edit_percent`` percent of it edited.

    Passages are ``passage_chars`` characters long (about 13 words) and start every ``stride`` characters, with a
    final passage aligned to the end of the item. A shorter item is a single passage. Items under ``min_chars`` are
    skipped, as such short phrases are too common to indicate contamination. Matching is case-insensitive, and each
    run of non-alphanumeric characters is normalized to a single space.
    """

    passage_chars: int = 80
    stride: int = 20
    min_chars: int = 20
    edit_percent: int = 10
    q: int = 8

    def __post_init__(self):
        if not (
            0 < self.q <= self.min_chars <= self.passage_chars
            and 0 < self.stride <= self.passage_chars
        ):
            raise ValueError(
                "A passage must be at least as long as min_chars, q and the stride."
            )
        if (
            self.edits(self.passage_chars)
            < self.passage_chars * self.edit_percent // 100
        ):
            raise ValueError(
                "So many edits can destroy every q-gram of a passage; choose a smaller q."
            )

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for a passage, capped for very short ones so one q-gram stays intact."""
        return np.minimum(length * self.edit_percent // 100, length // self.q - 1)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (``item_id``, ``text``).

    Each row has the document's ``key`` and ``doc_id``, the ``item_id``, the number of matched passages
    ``n_passages``, their minimum edit distance ``edits``, and the code point range [``start``, ``end``) that spans
    all matches. Null and empty texts on either side never match. Duplicate rows count once, and items that share
    an id are treated as one item.
    """
    passages = _extract_passages(benchmark, config)
    matches = []
    for shard_start in range(0, max(passages.count(), 1), SHARD_PASSAGES):
        shard = passages.filter(
            col("passage").between(shard_start, shard_start + SHARD_PASSAGES - 1)
        )
        texts = [text for _, text in sorted(shard.select("passage", "text").collect())]
        index = docs.sparkSession.sparkContext.broadcast(_build_index(texts, config))
        shard_matches = scratch_table(_find_matches(docs, index, config))
        matches.append(
            shard_matches.withColumn("passage", col("passage") + shard_start)
        )
        index.destroy()
    return (
        union_all(matches)
        .join(passages.select("passage", "item_id"), "passage")
        .groupBy("key", col("key.doc_id").alias("doc_id"), "item_id")
        .agg(
            count_distinct("passage").alias("n_passages"),
            F.min("edits").alias("edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the uncontaminated rows unchanged. An empty benchmark keeps every row."""
    contaminated_keys = scratch_table(
        find_contamination(docs, benchmark, config).select("key").distinct()
    )
    return join_results(docs, document_key(), contaminated_keys, "left_anti")


def _extract_passages(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    def chunk(text: str) -> list[str]:
        normalized = " ".join(
            "".join(map(_normalize_char, text.replace(PAD_CHAR, " "))).split()
        )
        last_start = max(len(normalized) - config.passage_chars, 0)
        starts = (
            [*range(0, last_start, config.stride), last_start]
            if len(normalized) >= config.min_chars
            else []
        )
        return [normalized[start : start + config.passage_chars] for start in starts]

    chunks = map_text_batches(
        lambda texts: pa.array(map(chunk, texts.to_pylist()), pa.list_(pa.string())),
        "array<string>",
    )
    passages = benchmark.select("item_id", chunks.alias("cuts")).select(
        "item_id", explode("cuts").alias("text")
    )
    return with_global_row_number(
        passages.distinct(), ["item_id", "text"], "passage", first=0
    )


def _normalize_char(character: str) -> str:
    return (
        character.casefold()[0] if character.isalnum() or character == PAD_CHAR else " "
    )


def _build_index(passages: list[str], config: MatchConfig) -> dict[str, np.ndarray]:
    """Build a code point matrix of the passages and a hash table mapping q-grams to their positions in it."""
    codes = to_code_points(
        "".join(passage.ljust(config.passage_chars, PAD_CHAR) for passage in passages),
        str,
    )
    lengths = np.array([len(passage) for passage in passages], np.int64)
    positions = concat_ranges(
        np.arange(len(passages)) * config.passage_chars, lengths - config.q + 1
    )
    qgrams = _hash_qgrams(codes, config.q)[positions]
    order = np.argsort(qgrams)
    slot_bits = min(len(positions).bit_length() + 2, 22)
    slot_sizes = np.bincount(
        qgrams >> np.uint32(32 - slot_bits), minlength=1 << slot_bits
    )
    return {
        "codes": codes.reshape(-1, config.passage_chars),
        "lengths": lengths,
        "qgrams": qgrams[order],
        "places": positions[order].astype(np.int32),
        "slot_shift": np.uint32(32 - slot_bits),
        "slot_used": slot_sizes > 0,
        "slot_starts": np.concatenate([[0], np.cumsum(slot_sizes)]).astype(np.int32),
    }


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add false candidate bands, which alignment rejects."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
    return hashes


def _find_matches(docs: DataFrame, index: Broadcast, config: MatchConfig) -> DataFrame:
    fields = ", ".join(f"{name}: long" for name in _MATCH_FIELDS)
    matches = map_text_batches(
        lambda texts: _Matcher(index.value, config).search(texts),
        f"array<struct<{fields}>>",
    )
    return docs.select(document_key().alias("key"), matches.alias("matches")).select(
        "key", inline("matches")
    )


class _Matcher:
    """Searches a batch of texts for indexed passages. A diagonal is the text position minus the passage position."""

    def __init__(self, index: dict[str, np.ndarray], config: MatchConfig):
        self.index = index
        self.q = config.q
        self.longest = config.passage_chars
        self.budgets = config.edits(index["lengths"])
        self.needed_hits = index["lengths"] + 1 - self.q * (self.budgets + 1)
        # A band is two adjacent strips of diagonals. Its alignment may extend one more strip on each side.
        self.strip = max(int(config.edits(self.longest)), 1)
        self.reach = self.longest + 4 * self.strip

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        stream = CharacterStream(texts, margin=self.reach)
        results = [np.zeros((len(_MATCH_FIELDS), 0), np.int64)]
        for codes, offsets in self._plain_blocks(stream):
            bands = self._promising_bands(codes)
            for i in range(0, bands.shape[1], ALIGNMENTS_AT_ONCE):
                passage, start, last, edits = self._align(
                    codes, *bands[:, i : i + ALIGNMENTS_AT_ONCE]
                )
                results.append(
                    [
                        passage,
                        offsets.take(start, mode="clip"),
                        offsets.take(last, mode="clip") + 1,
                        edits,
                    ]
                )
        matches = np.concatenate(results, axis=1)
        passage, start, end, edits = matches[:, np.argsort(matches[1])]
        rows = np.searchsorted(stream.starts, start, side="right") - 1
        text_start = stream.starts[rows] + self.reach
        text_length = np.diff(stream.starts)[rows] - 2 * self.reach
        fields = [
            passage,
            np.maximum(start - text_start, 0),
            np.minimum(end - text_start, text_length),
            edits,
        ]
        return build_list_array(
            rows, pa.StructArray.from_arrays(fields, _MATCH_FIELDS), len(texts)
        )

    def _plain_blocks(
        self, stream: CharacterStream
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield case-folded blocks with repeated spaces collapsed, along with each character's original offset.

        Consecutive blocks overlap by more than the length of a match.
        """
        codes = np.zeros(1, np.uint32)
        offsets = np.zeros(1, np.int64)
        for start, block in stream.blocks(_normalize_char):
            is_space = np.concatenate([codes[-1:], block]) == ord(" ")
            keep_indices = np.flatnonzero(~(is_space[1:] & is_space[:-1]))
            codes = np.concatenate([codes[-self.reach :], block.take(keep_indices)])
            offsets = np.concatenate([offsets[-self.reach :], keep_indices + start])
            yield codes, offsets

    def _promising_bands(self, codes: np.ndarray) -> np.ndarray:
        """Return the passage and first diagonal of each candidate band that meets the q-gram hit threshold."""
        n_strips = (len(codes) + self.longest) // self.strip + 2
        cells = counts = np.zeros(0, np.int64)
        for passages, diagonals in self._shared_qgrams(codes):
            new_cells, new_counts = value_counts(
                passages * n_strips + (diagonals + self.longest) // self.strip
            )
            if len(cells):
                new_cells, inverse = np.unique(
                    np.concatenate([cells, new_cells]), return_inverse=True
                )
                new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
            cells, counts = new_cells, new_counts
        counts[:-1] += np.where(np.diff(cells) == 1, counts[1:], 0)
        passages, strips = np.divmod(
            cells[counts >= self.needed_hits[cells // n_strips]], n_strips
        )
        return np.array([passages, strips * self.strip - self.longest])

    def _shared_qgrams(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and diagonal of every q-gram the block shares with the index, in bounded batches."""
        qgrams = _hash_qgrams(codes, self.q)
        slots = qgrams >> self.index["slot_shift"]
        positions = np.flatnonzero(self.index["slot_used"].take(slots))
        slot_starts = self.index["slot_starts"].take(slots[positions])
        slot_sizes = self.index["slot_starts"].take(slots[positions] + 1) - slot_starts
        splits = np.flatnonzero(np.diff(np.cumsum(slot_sizes) // HITS_AT_ONCE)) + 1
        for text_pos, starts, sizes in zip(
            *(np.split(arr, splits) for arr in (positions, slot_starts, slot_sizes))
        ):
            text_pos = np.repeat(text_pos, sizes)
            entries = concat_ranges(starts, sizes)
            is_hit = self.index["qgrams"].take(entries) == qgrams.take(text_pos)
            index_pos = self.index["places"].take(entries[is_hit]).astype(np.int64)
            passages = index_pos // self.longest
            yield passages, text_pos[is_hit] - (index_pos - passages * self.longest)

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Compute the banded edit distance, vectorized over the candidate bands.

        Returns the passage, first and last character positions, and edit distance of each match. Each DP cell
        encodes its edit distance times the band width, plus the diagonal on which its alignment started.
        """
        width = 4 * self.strip
        min_diagonal = diagonals - self.strip
        positions = min_diagonal + np.arange(self.reach)[:, None]
        windows = np.where(
            (positions >= 0) & (positions < len(codes)),
            codes.take(positions, mode="clip"),
            0,
        )
        lengths = self.index["lengths"][passages]
        offsets = np.arange(width, dtype=np.int32)[:, None]
        dp = np.repeat(offsets, len(passages), axis=1)
        for row, characters in enumerate(self.index["codes"][passages].T):
            next_dp = dp + (windows[row : row + width] != characters) * np.int32(width)
            np.minimum(next_dp[:-1], dp[1:] + width, out=next_dp[:-1])
            next_dp = (
                np.minimum.accumulate(next_dp - offsets * width, axis=0)
                + offsets * width
            )
            dp = np.where(row < lengths, next_dp, dp)
        edits, start_offset = np.divmod(dp.min(axis=0), width)
        matches = np.array(
            [
                passages,
                min_diagonal + start_offset,
                min_diagonal + dp.argmin(axis=0) + lengths - 1,
                edits,
            ]
        )
        return matches[:, edits <= self.budgets[passages]]
