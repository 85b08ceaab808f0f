"""Count tokens in text using a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession

from tillhouse.llm.arrays import map_text_batches

VOCABULARY_FILENAME = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so chunk text at word boundaries, or after 8,192 characters without one.
_CHUNK_PATTERN = re.compile(r".{1,8192}\Z|.{0,8191}\S(?=[ \n])|.{8192}", re.DOTALL)


def token_count(spark: SparkSession, vocab_path: str | None = None) -> Column:
    """Return the token count of the ``text`` column. Null counts as 0, and special tokens are treated as plain text.

    ``vocab_path`` is a tiktoken ranks file and defaults to the multilingual vocabulary in ``$TOKENIZER_DIR``. Its
    contents are broadcast, so the file only needs to exist on the driver.
    """
    path = Path(vocab_path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILENAME))
    vocab_broadcast = spark.sparkContext.broadcast({"ranks": path.read_bytes()})

    def count_tokens(texts: pa.Array) -> pa.Array:
        # Workers cache broadcast values, so storing the encoder there builds it only once per worker.
        if "encoder" not in vocab_broadcast.value:
            lines = map(bytes.split, vocab_broadcast.value["ranks"].splitlines())
            ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
            encoder = tiktoken.Encoding(
                path.stem,
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            vocab_broadcast.value["encoder"] = encoder
        encode = vocab_broadcast.value["encoder"].encode_ordinary
        counts = [
            sum(len(encode(chunk)) for chunk in _CHUNK_PATTERN.findall(text))
            for text in texts.to_pylist()
        ]
        return pa.array(counts, pa.int64())

    return map_text_batches(count_tokens, "long")
