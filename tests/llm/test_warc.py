"""Round-trip tests for chunked WARC reads and writes. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import random
import re
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.support import documents, generate_text
from tests.support import collect_dicts, collect_tuples
from tillhouse.llm import page_archive
from tillhouse.llm.page_archive import archive_pages, index_pages
from tillhouse.llm.warc import CHUNK_COLUMNS, header, read_archives, write_archives

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 5, 1, 12)


def record(block, *headers):
    lines = [
        "WARC/1.0",
        "WARC-Record-ID: <urn:x>",
        *headers,
        f"content-length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    rng = random.Random(13)
    htmls = [
        "".join(rng.choices("aé😀\r\n\0", k=size)) for size in (0, 1, 40, 3000)
    ] + ["x" * 256]
    archive_dir = tmp_path_factory.mktemp("warc") / "100% of a crawl"
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate([*htmls, htmls[3]])
    ]
    assert archive_pages(
        documents(spark, rows, PAGES_SCHEMA),
        str(archive_dir),
        CAPTURED_AT,
        chunk_bytes=50,
    ) == len(rows)
    return archive_dir, [html.encode() for html in htmls]


def test_chunks_round_trip_with_running_digest(spark, archived):
    archive_dir, payloads = archived
    chunks = collect_dicts(
        read_archives(spark, str(archive_dir), chunk_bytes=128).withColumn(
            "page", header("page-id").cast("int")
        )
    )
    for page_id, payload in enumerate([*payloads, b""]):
        page_chunks = sorted(
            (chunk for chunk in chunks if chunk["page"] == page_id),
            key=lambda chunk: chunk["chunk_no"],
        )
        assert [chunk["data"] for chunk in page_chunks] == [
            payload[offset : offset + 128]
            for offset in range(0, len(payload) or 1, 128)
        ]
        for chunk in page_chunks:
            assert (
                chunk["running_sha256"]
                == hashlib.sha256(payload[: 128 * (chunk["chunk_no"] + 1)]).hexdigest()
            )
            assert chunk["is_last"] == (chunk is page_chunks[-1])


def test_output_files_are_standard_warc(archived):
    archive_dir, payloads = archived
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.iterdir()
    )
    records = {}
    while remaining:
        raw_headers, _, remaining = remaining.partition(b"\r\n\r\n")
        headers = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_headers.decode()))
        length = int(headers["Content-Length"])
        assert (
            raw_headers.startswith(b"WARC/1.1\r\n")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        records[int(headers["Page-ID"])], remaining = (
            headers,
            remaining[:length].partition(b"\r\n\r\n")[2],
        ), remaining[length + 4 :]
    assert [payload for _, (_, payload) in sorted(records.items())] == [*payloads, b""]
    assert len({headers["WARC-Record-ID"] for headers, _ in records.values()}) == len(
        records
    )
    assert records[5][0]["WARC-Refers-To"] == records[3][0]["WARC-Record-ID"]
    assert records[5][0]["WARC-Date"] == "2024-05-01T12:00:00Z"


@pytest.mark.usefixtures("like_a_cluster")
def test_large_payloads_are_shuffled_as_chunks_and_deduplicated(
    spark, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_write(chunks_df, *args, **kwargs):
        plans.append(chunks_df._jdf.queryExecution().executedPlan().toString())
        return write_archives(chunks_df, *args, **kwargs)

    monkeypatch.setattr(page_archive, "write_archives", capture_plan_and_write)
    htmls = [generate_text(i, 3000) for i in range(4)]
    rows = [(page_id, "u", htmls[page_id % 4]) for page_id in range(60)]
    archive_pages(
        documents(spark, rows, PAGES_SCHEMA),
        str(tmp_path),
        CAPTURED_AT,
        chunk_bytes=100,
    )
    index = collect_tuples(
        index_pages(read_archives(spark, str(tmp_path))),
        "page_id",
        "payload_digest",
        "refers_to",
    )
    assert index == [
        (n, hashlib.sha256(html.encode()).hexdigest(), n % 4 if n > 3 else None)
        for n, _, html in rows
    ]
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial\n(.*(Sort|Project).*\n)+.*Generate",
        plans[0],
    )


def test_repartitioned_chunks_round_trip_with_orphaned_revisit(
    spark, tmp_path, archived
):
    chunks_df = read_archives(spark, str(archived[0]), chunk_bytes=64).filter(
        header("Page-ID") != "3"
    )
    assert write_archives(chunks_df.repartition(5), str(tmp_path)) == 5
    reloaded_df = read_archives(spark, str(tmp_path), chunk_bytes=64)
    assert collect_tuples(reloaded_df, *CHUNK_COLUMNS) == collect_tuples(
        chunks_df, *CHUNK_COLUMNS
    )
    assert collect_tuples(
        index_pages(reloaded_df).filter("page_id = 5"), "record_type", "payload_bytes"
    ) == [("revisit", None)]
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, str(tmp_path))


def test_missing_chunk_fails_write_without_publishing(spark, tmp_path, archived):
    chunks_df = read_archives(spark, str(archived[0]), chunk_bytes=64).filter(
        header("Page-ID") == "4"
    )
    with pytest.raises(PythonException, match="192 of 256 bytes"):
        write_archives(chunks_df.filter("NOT is_last"), str(tmp_path))
    assert not list(tmp_path.glob("*.gz"))


def test_reads_third_party_archives_and_verifies_digests(spark, tmp_path):
    digest = (
        "WARC-Payload-Digest: sha1:"
        + base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    )
    records = [
        record(b"info", "WARC-Type:\r\n warcinfo"),
        record(b"body", digest),
        record(b"b0dy", digest),
    ]
    (tmp_path / "other.warc").write_bytes(b"".join(records))
    chunks_df = read_archives(spark, str(tmp_path)).select(
        "data", header("WARC-Type"), "intact"
    )
    assert collect_tuples(chunks_df) == [
        (b"b0dy", None, False),
        (b"body", None, True),
        (b"info", "warcinfo", None),
    ]


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(record(b"x" * 99)[:-20]),
        gzip.compress(record(b"x"))[:-12],
        b"text",
    ],
    ids=["record cut off", "file cut off", "not gzip"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "cut.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        read_archives(spark, str(tmp_path)).count()
