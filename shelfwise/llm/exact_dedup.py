"""Exact deduplication with an extendible hash index on shared storage, using only built-in functions.

Adding documents takes three steps:

1. Hashes are counted per range, and the directory splits every bucket that would exceed its capacity.
2. Texts are shuffled once, together with the buckets' existing entries, to the partition that owns their
   bucket range. Each task resolves hash collisions by chaining, comparing texts byte for byte, and
   writes each bucket's page. Buckets with no new rows are not rewritten.
3. Splitting cannot separate duplicates of the same text, so a skewed bucket is spread across overflow
   pages in separate partitions. Only the entries of those pages are then compared again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    first,
    floor,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfwise.llm.documents import WHITESPACE_CHARS, text_hash, text_or_empty
from shelfwise.llm.hash_directory import (
    MAX_DEPTH,
    ROOT_BUCKET,
    HashDirectory,
    hash_range_id,
    bucket_range_start,
)
from shelfwise.session import shuffle_partitions
from shelfwise.sources import files
from shelfwise.sources.stored import VersionedOutput

# Matches any run of whitespace that is not already a single space.
IRREGULAR_WHITESPACE_PATTERN = (
    rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))"
)
SLOT_SCHEMA = "slot int, bucket int, pages int, segment string"
ENTRY_KEY_COLUMNS = ("key", "page", "chain")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, without trimming."""
    return regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ")


class TextIndex(VersionedOutput):
    """Persistent index of distinct texts. A bucket is split when it exceeds ``capacity`` distinct hashes.

    ``hash_of`` maps a text to its 64-bit key and must not change for a given index. It does not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        capacity: int = 2048,
        hash_of: Callable[[Column], Column] = xxhash64,
    ):
        super().__init__(spark, path)
        self.capacity = capacity
        self.hash_of = hash_of

    def directory(self) -> HashDirectory:
        """Return the most recently published hash directory."""
        return (
            HashDirectory(tuple(self._note()["buckets"]))
            if self.exists()
            else HashDirectory()
        )

    def entries(self) -> DataFrame:
        """Return one row per ``text`` and ``page``, with ``key``, ``chain`` position, ``keep_id`` and ``copies``."""
        manifest = self._note()
        pages = self.spark.read.parquet(
            *[f"{self.path}/{segment}/pages" for segment in manifest["segments"]]
        )
        entries = pages.where("is_entry").select(
            *ENTRY_KEY_COLUMNS, "text", "keep_id", "copies", "written_to"
        )
        current = self._routed(entries, self.directory(), manifest["newest"]).where(
            "segment = written_to"
        )
        return current.select("bucket", *ENTRY_KEY_COLUMNS, "text", "keep_id", "copies")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the documents and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and two hashes per row.

        Texts are compared after ``normalise_whitespace``, with null treated as empty. Among duplicates, a previously
        indexed document is kept, or else the one with the smallest id (nulls last). On a tie, only one row is
        ``kept``. ``group_size`` includes rows from earlier calls. Long texts are never truncated, other columns
        are ignored, and empty input produces empty output. A failed call leaves the index unchanged.
        """
        version, manifest = self._latest()
        texts = docs.select(
            "doc_id", text_hash(), normalise_whitespace(text_or_empty()).alias("text")
        )
        df = texts.withColumns(
            {"key": self.hash_of(col("text")), "copies": lit(1), "is_new": lit(True)}
        )
        if version:
            existing = self.entries().selectExpr(
                "keep_id AS doc_id", "text", "key", "copies", "false AS is_new"
            )
            df = df.unionByName(existing, allowMissingColumns=True)

        segment = self._new_segment()
        range_stats = self._loads(df)
        directory = self.directory().split(
            {
                range_id
                for range_id, stats in range_stats.items()
                if stats.hashes > self.capacity
            }
        )
        segments = self._write_slots(
            directory, range_stats, segment, manifest.get("newest")
        )
        affected_rows = self._routed(df, directory, segment).where(
            col("segment") == segment
        )
        _build_pages(affected_rows, segment).write.parquet(
            f"{self.path}/{segment}/pages", compression="zstd"
        )
        self._publish(
            {"segments": segments, "newest": segment, "buckets": directory.buckets},
            after=version,
        )
        return _build_dedup_results(
            self.spark.read.parquet(f"{self.path}/{segment}/pages")
        )

    def _loads(self, df: DataFrame) -> dict[int, Row]:
        """Count ``hashes``, ``rows`` and ``new_rows`` for the root range and both halves of each over-capacity range."""
        sums = [F.sum(name).alias(name) for name in ("hashes", "rows", "new_rows")]
        key_counts = df.groupBy("key").agg(
            lit(1).alias("hashes"),
            count("*").alias("rows"),
            count_if("is_new").alias("new_rows"),
        )
        leaf_counts = key_counts.groupBy(
            hash_range_id(col("key"), MAX_DEPTH).alias("deepest")
        ).agg(*sums)
        ancestor_id = explode(
            array(*[shiftright("deepest", levels) for levels in range(MAX_DEPTH + 1)])
        )
        range_counts = (
            leaf_counts.withColumn("name", ancestor_id).groupBy("name").agg(*sums)
        )
        parent_count = F.sum("hashes").over(Window.partitionBy(shiftright("name", 1)))
        is_needed = (col("in_parent") > self.capacity) | (col("name") == ROOT_BUCKET)
        return {
            row.name: row
            for row in range_counts.withColumn("in_parent", parent_count)
            .where(is_needed)
            .collect()
        }

    def _write_slots(
        self,
        directory: HashDirectory,
        range_stats: dict[int, Row],
        segment: str,
        prev_segment: str | None,
    ) -> list[str]:
        """Write each slot's bucket, page count and segment, and return the segments in use."""
        prev_slots = (
            files.read_json(self.spark, self._slots_file(prev_segment))
            if prev_segment
            else [{"segment": segment}]
        )
        avg_bucket_rows = (
            range_stats[ROOT_BUCKET].rows / len(set(directory.buckets))
            if range_stats
            else 0
        )
        rows_per_page = 2 * max(self.capacity, avg_bucket_rows)
        max_pages = shuffle_partitions(self.spark)
        slots = []
        for index, (slot, bucket) in enumerate(directory.slots.items()):
            if bucket in range_stats and range_stats[bucket].new_rows:
                num_pages = min(
                    math.ceil(range_stats[bucket].rows / rows_per_page), max_pages
                )
                slot_segment = segment
            else:
                num_pages = 1
                slot_segment = prev_slots[
                    index * len(prev_slots) // len(directory.buckets)
                ]["segment"]
            slots.append(
                {
                    "slot": slot,
                    "bucket": bucket,
                    "pages": num_pages,
                    "segment": slot_segment,
                }
            )
        files.write_json(self.spark, self._slots_file(segment), slots)
        return sorted({segment, *(slot["segment"] for slot in slots)})

    def _routed(
        self, df: DataFrame, directory: HashDirectory, segment: str
    ) -> DataFrame:
        slots = self.spark.read.json(
            self._slots_file(segment), SLOT_SCHEMA, multiLine=True
        )
        return df.withColumn("slot", hash_range_id(col("key"), directory.depth)).join(
            broadcast(slots), "slot"
        )

    def _slots_file(self, segment: str) -> str:
        return f"{self.path}/{segment}/directory.json"


def _build_pages(df: DataFrame, segment: str) -> DataFrame:
    """Build the index pages. The first row for each text on a page is its entry, and only that row stores the text."""
    # Salt by input partition id, which spreads even identical rows and is stable across task retries.
    page = pmod(spark_partition_id(), col("pages"))
    num_partitions = shuffle_partitions(df.sparkSession)
    chain_columns = ("owner", "bucket", "page", "key")
    # Each partition owns an equal-sized key range. A bucket's overflow pages go to the following partitions.
    partition_id = pmod(
        floor(bucket_range_start(col("bucket")) * num_partitions) + col("page"),
        lit(num_partitions),
    ).cast("int")
    partitioned = (
        df.withColumn("page", page)
        .withColumn("owner", partition_id)
        .repartitionById(num_partitions, "owner")
    )
    chain_position = (
        dense_rank().over(Window.partitionBy(*chain_columns).orderBy("text")) - 1
    )
    chained = _mark_duplicates(partitioned, *chain_columns, "text").withColumn(
        "chain", chain_position
    )
    return chained.select(
        "bucket",
        *ENTRY_KEY_COLUMNS,
        when(col("is_entry"), col("text")).alias("text"),
        sha2("text", 256).alias("text_sha256"),
        (col("pages") > 1).alias("overflows"),
        lit(segment).alias("written_to"),
        *("doc_id", "text_hash", "is_new", "is_entry", "keep_id", "copies"),
    )


def _mark_duplicates(df: DataFrame, *key_columns: str) -> DataFrame:
    """Add each duplicate group's ``keep_id`` and total ``copies`` to its rows, and flag the first as ``is_entry``."""
    window = Window.partitionBy(*key_columns).orderBy(
        "is_new", asc_nulls_last("doc_id"), "text_hash"
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "keep_id": first("doc_id").over(unbounded_window),
            "copies": F.sum("copies").over(unbounded_window),
            "is_entry": row_number().over(window) == 1,
        }
    )


def _build_dedup_results(pages: DataFrame) -> DataFrame:
    """Merge duplicate groups across overflow pages and return the result for each new row.

    There are no hot keys: a text has at most one entry per page, and the join key includes the page.
    """
    overflow_rows = pages.where("overflows")
    entries = _mark_duplicates(overflow_rows.where("is_entry"), "key", "text")
    merged_entries = entries.select(
        *ENTRY_KEY_COLUMNS, "keep_id", "copies", col("is_entry").alias("is_first_page")
    )
    resolved_rows = overflow_rows.drop("keep_id", "copies").join(
        merged_entries, list(ENTRY_KEY_COLUMNS)
    )
    all_rows = (
        pages.where(~col("overflows"))
        .withColumn("is_first_page", lit(True))
        .unionByName(resolved_rows)
    )
    return all_rows.where("is_new").select(
        "doc_id",
        "keep_id",
        col("copies").alias("group_size"),
        (col("is_entry") & col("is_first_page")).alias("kept"),
        "text_sha256",
        "text_hash",
    )
