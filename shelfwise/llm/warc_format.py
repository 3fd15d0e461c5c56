"""Column expressions for building and parsing WARC 1.1 records, and WARC file I/O.

A record is modelled as a ``header``, a ``payload`` and two CRLFs. The header is everything before the
payload: the WARC fields and, for an HTTP message, its status line and header fields.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    least,
    length,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from shelfwise.llm.tasks.warc_files import records_at_uris, records_of_files

CRLF = "\r\n"
BLANK_LINE = 2 * CRLF
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DEFAULT_URL = "about:blank"

# Extension fields that link records to their source rows.
PAGE_FIELD = "Page-ID"
REFERRED_PAGE_FIELD = "Refers-To-Page-ID"


def build_capture_header(page: Column, original: Column, date: str) -> Column:
    """Build a response record header, or a revisit record header where ``original`` is not null.

    ``page`` is a struct of ``page_id``, ``url``, ``payload_digest`` and ``payload_bytes``.
    ``original`` is a struct of ``page_id`` and ``url``.
    """
    digest = page["payload_digest"]
    is_revisit = original.isNotNull()
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": page["payload_bytes"],
        },
    )
    revisit_fields = {
        "WARC-Profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": lit(date),
        REFERRED_PAGE_FIELD: original["page_id"],
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        PAGE_FIELD: page["page_id"],
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(page["payload_bytes"]),
    }
    return concat(_format_header_block("WARC/1.1", fields), http_header).cast("binary")


def extract_warc_fields(record: Column) -> Column:
    """Extract the leading WARC fields of a record or header as a string for ``get_field``."""
    return substring_index(record.cast("string"), BLANK_LINE, 1)


def get_field(fields: Column, name: str) -> Column:
    """Return a field's value by case-insensitive name, or null if it is missing."""
    return nullif(
        regexp_extract(fields, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def header_length(record: Column) -> Column:
    """Return the number of bytes before the payload. A record without a payload is treated as header-only."""
    fields = extract_warc_fields(record)
    record_end = length(record) - len(BLANK_LINE)
    http_header_end = octet_length(
        substring_index(record.cast("string"), BLANK_LINE, 2)
    ) + len(BLANK_LINE)
    return (
        when(get_field(fields, "WARC-Type") == "revisit", record_end)
        .when(
            get_field(fields, "Content-Type").startswith("application/http"),
            least(http_header_end, record_end),
        )
        .otherwise(least(octet_length(fields) + len(BLANK_LINE), record_end))
    )


def write_warc_files(records: DataFrame, path: str, compression: str = "none") -> None:
    """Write the ``record`` column to a new directory, one WARC file per task. ``gzip`` applies per file, not per record."""
    record = col("record")
    unterminated = record.substr(lit(1), length(record) - len(BLANK_LINE)).cast(
        "string"
    )
    records.select(unterminated).write.text(
        path, compression=compression, lineSep=BLANK_LINE
    )


def read_warc_files(
    spark: SparkSession, path: str, *, streamed: bool = False
) -> DataFrame:
    """Read the exact bytes of each ``record`` from plain or gzipped WARC files. A corrupt file fails the query.

    By default, Spark loads each file whole, from any file system and up to 2 GB. With ``streamed``, files can be
    any size and use a few megabytes of memory, but tasks open them directly, so they must be on HDFS, S3, GCS
    or a shared mount.
    """
    binary_files = spark.read.format("binaryFile").load(path)
    if streamed:
        return binary_files.select(col("_metadata.file_path").alias("uri")).mapInArrow(
            records_at_uris, "record binary"
        )
    return binary_files.select("path", "content").mapInArrow(
        records_of_files, "record binary"
    )


def _format_header_block(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a CRLF-delimited header block, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws(CRLF, lit(first_line), *lines), lit(BLANK_LINE))


def _record_id(page: Column, payload_digest: Column, date: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same id."""
    name_hash = md5(
        concat_ws(
            " ", page["page_id"].cast("string"), page["url"], payload_digest, lit(date)
        )
    )
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Return the target URI with whitespace percent-encoded to prevent header injection."""
    uri = coalesce(nullif(url, lit("")), lit(DEFAULT_URL))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri
