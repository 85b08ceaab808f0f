"""Archive web pages as WARC records, deduplicating identical payloads.

Payloads are split into chunks by the task that reads them, so no shuffle, sort or Python worker holds a full payload.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    rank,
    regexp_replace,
    sha2,
    struct,
    when,
)

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.warc import (
    CHUNK_BYTES,
    header,
    format_headers,
    split_payloads,
    write_archives,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.session import scratch_table

# Below this size, a payload takes less space than the revisit headers that would reference it.
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "Page-ID"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    chunk_bytes: int = CHUNK_BYTES,
) -> int:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) and return the record count.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among rows that share a payload of at least
    ``MIN_REVISIT_BYTES``, the one with the smallest id (nulls last, ties broken by URL) becomes the response record
    and the rest become revisit records. This also applies to duplicate rows. A null URL is written as ``about:blank``,
    and ``captured_at`` must be in UTC.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    is_small = octet_length("payload") < MIN_REVISIT_BYTES
    capture = struct(
        col("page_id").isNull().alias("unnamed"),
        "page_id",
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        monotonically_increasing_id().alias("serial"),
    )
    # Materialize so that the generated serial numbers, which distinguish duplicate rows, stay stable.
    captures = scratch_table(
        pages.select(
            capture.alias("capture"),
            "digest",
            when(is_small, col("payload")).alias("payload"),
        )
    )
    large_captures = captures.filter(col("payload").isNull()).drop("payload")
    originals = large_captures.groupBy("digest").agg(
        F.min("capture").alias("original"), count("*").alias("copies")
    )

    chunks = _deduplicate_payloads(pages.filter(~is_small), chunk_bytes)
    # A sort-merge join keeps a record's chunks in one partition, which broadcasting the chunks might not.
    responses = chunks.join(
        originals.select("digest", col("original").alias("capture")).hint("merge"),
        "digest",
    )
    revisits = join_lookup(
        large_captures, originals.filter("copies > 1"), ["digest"], "inner"
    ).filter("capture <> original")
    small_captures = captures.filter(col("payload").isNotNull())
    small_records = revisits.withColumn("payload", lit(b"")).unionByName(
        small_captures, allowMissingColumns=True
    )
    sorted_responses = responses.sortWithinPartitions("digest", "chunk_no")
    records = sorted_responses.unionByName(
        split_payloads(small_records, chunk_bytes), allowMissingColumns=True
    )
    return write_archives(
        _with_headers(records, captured_at), output_dir, in_order=True
    )


def index_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in a chunk table read from WARC archives.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read. For a revisit, they come from the
    referenced response, whose page id is ``refers_to``. All three are null if that response is not in ``chunks``.
    """
    records = scratch_table(
        chunks.filter("is_last").select(
            header(PAGE_ID_HEADER).try_cast("long").alias("page_id"),
            "payload_bytes",
            col("running_sha256").alias("payload_digest"),
            header("WARC-Type").alias("record_type"),
            lit(None).cast("long").alias("refers_to"),
            header("WARC-Target-URI").alias("url"),
            (col("chunk_no") + 1).alias("n_chunks"),
            "intact",
            coalesce(header("WARC-Refers-To"), "record_id").alias("stored_as"),
        )
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.drop("record_type", "refers_to", "url").withColumnRenamed(
        "page_id", "refers_to"
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "url", "stored_as"
    )
    return responses.unionByName(revisits.join(originals, "stored_as", "left")).drop(
        "stored_as"
    )


def _deduplicate_payloads(pages: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the chunks of each distinct payload, with each payload in a single partition.

    Each input task drops its local duplicates before the shuffle.
    """
    copies = pages.select(
        "digest", monotonically_increasing_id().alias("copy"), "payload"
    )
    copy_rank = rank().over(Window.partitionBy("digest").orderBy("copy"))
    return (
        split_payloads(copies, chunk_bytes)
        .withColumn("place", copy_rank)
        .filter("place = 1")
        .drop("copy", "place")
    )


def _with_headers(chunks: DataFrame, captured_at: datetime) -> DataFrame:
    date = lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")

    def build_record_id(capture_col: str) -> Column:
        record_hash = sha2(concat(col(capture_col).cast("string"), "digest", date), 256)
        return regexp_replace(
            record_hash,
            "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
            "<urn:uuid:$1-$2-8$3-8$4-$5>",
        )

    is_revisit = col("original").isNotNull()
    warc_headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("capture.url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        PAGE_ID_HEADER: col("capture.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    content_length = when(~is_revisit, col("payload_bytes"))
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": content_length,
    }
    http_head = concat(
        lit("HTTP/1.1 200 OK\r\n"), format_headers(http_headers), lit("\r\n")
    )
    header_cols = {
        "headers": format_headers(warc_headers),
        "http_head": http_head.cast("binary"),
    }
    return chunks.withColumn("record_id", build_record_id("capture")).withColumns(
        header_cols
    )
