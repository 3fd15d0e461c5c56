"""A content-addressed web archive that deduplicates payloads and reconstructs records with a join.

``payloads`` stores payload bytes keyed by their SHA-256, the content *address*. ``headers`` stores each
record's exact header and its payload address. Payloads are shuffled once on write and bucketed
by address, so reads shuffle only the headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfwise.llm.documents import text_or_empty
from shelfwise.llm.expressions import sha1_base32
from shelfwise.llm.warc_format import BLANK_LINE, build_capture_header, header_length
from shelfwise.operators.joins import SaltedRows, lookup_join
from shelfwise.session import shuffle_partitions
from shelfwise.sources import files
from shelfwise.sources.bucketed import read_bucketed, write_bucketed
from shelfwise.sources.workspace import ScratchTable

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
PAYLOAD_SCHEMA = "address binary, payload binary"


class PayloadArchive:
    """An archive directory. ``archive.json`` marks it as complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        path: str,
        min_revisit_bytes: int = 0,
        date: str = UNKNOWN_DATE,
    ) -> PayloadArchive:
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``, captured at ``date``.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id
        becomes a response record and the rest become revisit records. Rows tied for that id are all responses,
        and null ids sort lowest. Null html becomes an empty payload, and a null URL becomes ``about:blank``.
        Payloads are never truncated, other columns are ignored, and empty input produces an empty archive.
        """
        contents = pages.select(
            "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
        )
        metadata = ScratchTable(contents.select("page_id", "url", *_digest_columns()))
        latest_page = F.max(struct("page_id", "url")).alias("latest")
        duplicate_addresses = _find_duplicate_addresses(metadata.rows, latest_page)
        is_revisit = (col("payload_bytes") >= min_revisit_bytes) & ~col(
            "page_id"
        ).eqNullSafe(col("latest.page_id"))
        captures = lookup_join(metadata.rows, duplicate_addresses, "address").select(
            "address",
            struct("page_id", "url", "payload_digest", "payload_bytes").alias("page"),
            when(is_revisit, col("latest")).alias("original"),
        )
        header = build_capture_header(col("page"), col("original"), date).alias(
            "header"
        )
        headers = captures.select(
            "address", header, col("original").isNull().alias("holds_payload")
        )
        return cls(pages.sparkSession, path)._write(
            headers, contents, metadata, duplicate_addresses
        )

    @classmethod
    def of_records(cls, records: DataFrame, path: str) -> PayloadArchive:
        """Archive existing WARC records of any type from the ``record`` column, preserving their exact bytes.

        Null records are dropped and duplicates are preserved.
        """
        record = col("record")
        header_size = col("header_length")
        with_header_length = records.where(record.isNotNull()).select(
            "record", header_length(record).alias("header_length")
        )
        contents = with_header_length.select(
            record.substr(lit(1), header_size).alias("header"),
            record.substr(
                header_size + 1, length(record) - header_size - len(BLANK_LINE)
            ).alias("payload"),
        )
        metadata = ScratchTable(contents.select("header", *_digest_columns()))
        duplicate_addresses = _find_duplicate_addresses(metadata.rows)
        headers = metadata.rows.select(
            "address", "header", lit(True).alias("holds_payload")
        )
        return cls(records.sparkSession, path)._write(
            headers, contents, metadata, duplicate_addresses
        )

    def headers(self) -> DataFrame:
        """Return each record's ``header``, payload ``address`` and ``holds_payload`` (false for generated revisits)."""
        return self.spark.read.parquet(f"{self.path}/headers")

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``address``."""
        num_buckets = files.read_json(self.spark, f"{self.path}/archive.json")[
            "buckets"
        ]
        return read_bucketed(
            self.spark, f"{self.path}/payloads", PAYLOAD_SCHEMA, "address", num_buckets
        )

    def records(self) -> DataFrame:
        """Return the exact bytes of each ``record`` and the ``payload`` it contains or references.

        Every payload is verified against its address. A missing or corrupt payload fails the query.
        """
        joined = SaltedRows.of(self.headers(), "address").join(
            self.payloads().hint("merge"), "left"
        )
        integrity_error = raise_error(
            concat(lit("Absent or damaged payload "), F.hex("address"))
        )
        payload = when(_content_address() == col("address"), col("payload")).otherwise(
            integrity_error
        )
        verified = joined.select("header", "holds_payload", payload.alias("payload"))
        body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
        return verified.select(
            concat("header", body, lit(BLANK_LINE.encode())).alias("record"), "payload"
        )

    def _write(
        self, headers: DataFrame, contents: DataFrame, *scratch_tables: ScratchTable
    ) -> PayloadArchive:
        headers.write.parquet(f"{self.path}/headers", compression="zstd")
        num_buckets = shuffle_partitions(self.spark)
        # Each task deduplicates first, and the same shuffle partitions the remaining rows into their buckets.
        unique_payloads = contents.select(
            _content_address().alias("address"), "payload"
        ).dropDuplicates(["address"])
        write_bucketed(unique_payloads, f"{self.path}/payloads", "address", num_buckets)
        files.write_json(
            self.spark,
            f"{self.path}/archive.json",
            {"address": "sha256", "buckets": num_buckets},
        )
        for table in scratch_tables:
            table.discard()
        return self


def _content_address() -> Column:
    return unhex(sha2("payload", 256))


def _digest_columns() -> list[Column]:
    return [
        _content_address().alias("address"),
        sha1_base32(col("payload")).alias("payload_digest"),
        length("payload").cast("long").alias("payload_bytes"),
    ]


def _find_duplicate_addresses(metadata: DataFrame, *aggregates: Column) -> ScratchTable:
    """Return addresses used by multiple records. Raise on a hash collision, detected by comparing SHA-1 and length."""
    checksum = xxhash64("payload_digest", "payload_bytes")
    address_stats = metadata.groupBy("address").agg(
        count("*").alias("records"),
        (F.min(checksum) != F.max(checksum)).alias("collides"),
        *aggregates,
    )
    duplicate_addresses = ScratchTable(
        address_stats.where(col("records") > 1), collisions=count_if("collides")
    )
    if duplicate_addresses.metrics["collisions"]:
        raise ValueError(
            "Different payloads have the same SHA-256, so they cannot be stored by it."
        )
    return duplicate_addresses
