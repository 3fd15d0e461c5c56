"""Tests for the content-addressed archive against SQL and a minimal reference WARC parser."""

import base64
import gzip
import hashlib
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shelfwise.llm.equivalents import PAGE_RECORDS_SQL
from shelfwise.llm.jobs import archive_pages
from shelfwise.llm.warc import PayloadArchive
from shelfwise.llm.warc_format import read_warc_files, write_warc_files
from shelfwise.sources.local import create_local_df
from tests.llm.odd_rows import (
    assert_equals_sql,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, session_settings

# Synthetic pages. One URL attempts header injection, and one payload looks like the start of another record.
PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (3, "http://b.example/x y\r\nWARC-Type: forged", "<p>é</p>"),
    (2, None, "<p>é</p>"),
    (None, "http://c.example/", "<p>é</p>"),
    (4, "", None),
    (5, "http://d.example/", ""),
    *[(6, "http://e.example/", "twice")] * 2,
    (
        7,
        "http://f.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + "long " * 400_000,
    ),
]


def make_pages_df(spark):
    rows = [dict(zip(("page_id", "url", "html"), page)) for page in PAGES]
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string").coalesce(
            2
        )
    )


def parse_warc_record(record):
    """Validate a record's framing and return its WARC header fields and HTTP body."""
    header, rest = bytes(record).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert version == "WARC/1.1" and len(fields) == len(lines)
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    return fields, rest[:-4].split(b"\r\n\r\n", 1)[1]


def record(kind, content_type, block):
    header = f"WARC/1.0\r\nwarc-type:{kind}\r\nContent-Type: {content_type}\r\ncontent-length:  {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return PayloadArchive.of_pages(
        make_pages_df(spark),
        f"{tmp_path_factory.mktemp('warc')}/it's new",
        min_revisit_bytes=1,
    )


def test_job_matches_sql(spark, corpus):
    assert_equals_sql(archive_pages(spark, corpus), PAGE_RECORDS_SQL, corpus)


def test_records_are_well_formed_and_revisits_reference_original_response(archive):
    parsed = [
        (*parse_warc_record(row.record), bytes(row.payload))
        for row in archive.records().collect()
    ]
    responses = {
        fields["WARC-Record-ID"]: body
        for fields, body, _ in parsed
        if fields["WARC-Type"] == "response"
    }
    for fields, body, payload in parsed:
        assert (
            fields["WARC-Payload-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert (
            responses[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])] == payload
        )
        assert body == (payload if fields["WARC-Type"] == "response" else b"")
    assert_same_rows(
        [
            (fields.get("Page-ID"), fields.get("Refers-To-Page-ID"), payload.decode())
            for fields, _, payload in parsed
        ],
        [
            (
                page_id and str(page_id),
                "3" if page_id in (1, 2, None) else None,
                html or "",
            )
            for page_id, _, html in PAGES
        ],
    )


def test_payloads_are_deduplicated_and_not_shuffled_on_read(archive):
    assert sorted(
        row.payload.decode() for row in archive.payloads().collect()
    ) == sorted({p[2] or "" for p in PAGES})
    plan = get_executed_plan(archive.records())
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_exports_archive_as_warc_files(spark, archive, tmp_path):
    write_warc_files(archive.records(), f"{tmp_path}/files", compression="gzip")
    expected = archive.records().select("record").collect()
    assert_same_rows(read_warc_files(spark, f"{tmp_path}/files").collect(), expected)


def test_streamed_read_bypasses_binary_file_size_limit(spark, tmp_path):
    records = [
        record("resource", "text/plain", bytes([i]) * 1_000_000) for i in range(9)
    ]
    (crawl_dir := tmp_path / "crawl 100%").mkdir()
    (crawl_dir / "a b.warc").write_bytes(b"".join(records[:5]))
    (crawl_dir / "c.warc.gz").write_bytes(b"".join(map(gzip.compress, records[5:])))
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100"}):
        rows = read_warc_files(spark, str(crawl_dir), streamed=True).collect()
    assert sorted(bytes(row.record) for row in rows) == records


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    payload = bytes(range(256)) + b"\r\n\r\n\xe2"
    records = [
        record("warcinfo", "application/warc-fields", b"software: none\r\n"),
        record(
            "response",
            "application/http; msgtype=response",
            b"HTTP/1.0 200 OK\r\nX: \xe9\r\n\r\n" + payload,
        ),
        *[record("resource", "image/png", payload)] * 2,
        record("revisit", "application/http", b"HTTP/1.0 304 Not Modified\r\n\r\n"),
        record("request", "application/http", b"GET / HTTP/1.0\r\n"),
        record("metadata", "text/plain", b""),
    ]
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "files/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[3:]))
    )
    imported_archive = PayloadArchive.of_records(
        read_warc_files(spark, f"{tmp_path}/files"), f"{tmp_path}/archive"
    )
    assert sorted(
        bytes(row.record) for row in imported_archive.records().collect()
    ) == sorted(records)
    assert sorted(
        bytes(row.payload) for row in imported_archive.payloads().collect()
    ) == [b"", payload, b"software: none\r\n"]

    # Simulate corruption: payloads that no longer match their digests, and a truncated file.
    corrupt_dir = shutil.copytree(
        imported_archive.path,
        tmp_path / "damaged",
        ignore=shutil.ignore_patterns(".*.crc"),
    )
    for path in corrupt_dir.glob("payloads/*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table.set_column(
                1, "payload", pa.array([b"changed"] * len(table), pa.binary())
            ),
            path,
        )
    with pytest.raises(PySparkException, match="damaged payload"):
        PayloadArchive(spark, str(corrupt_dir)).records().collect()
    (tmp_path / "cut.warc").write_bytes(records[1][:-9])
    with pytest.raises(PySparkException, match="Content-Length"):
        read_warc_files(spark, f"{tmp_path}/cut.warc").collect()
