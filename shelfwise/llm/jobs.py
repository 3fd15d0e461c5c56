"""Job entry points that run each corpus operator on a directory's ``documents``, ``labels`` and ``pages`` tables.

Jobs return one row per input row, with digests in place of large values. Jobs that write data accept
an output directory and default to a temporary one that is deleted when the application exits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from shelfwise.llm.bpe import BytePairCodec
from shelfwise.llm.documents import DOCUMENTS, PAGES, ensure_parallelism
from shelfwise.llm.exact_dedup import TextIndex
from shelfwise.llm.expressions import sha1_base32
from shelfwise.llm.models import (
    is_held_out,
    train_secret_forest,
    train_toxicity_lexicon,
)
from shelfwise.llm.packing import LengthBuckets
from shelfwise.llm.quality_rules import BASE_RULES, REPORTED_COUNTS, assess_quality
from shelfwise.llm.simhash import cluster_near_duplicates
from shelfwise.llm.token_counts import TokenCountCache
from shelfwise.llm.token_store import TokenStore
from shelfwise.llm.toxicity import THRESHOLD
from shelfwise.llm.warc import PayloadArchive
from shelfwise.llm.warc_format import (
    PAGE_FIELD,
    REFERRED_PAGE_FIELD,
    get_field,
    extract_warc_fields,
)
from shelfwise.sources.workspace import create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
STORE_EOS_ID = 2
PACKING_EOS_ID = 0
SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 512


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC records with deduplicated payloads, then read back each record's metadata."""
    archive = PayloadArchive.of_pages(
        PAGES.read(spark, data_dir), _folder(spark, output_dir, "page_archive")
    )
    records = archive.records().select(
        extract_warc_fields(col("record")).alias("fields"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(col("payload")).alias("payload_digest"),
    )
    return records.select(
        get_field(col("fields"), PAGE_FIELD).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        get_field(col("fields"), "WARC-Type").alias("record_type"),
        get_field(col("fields"), REFERRED_PAGE_FIELD).cast("long").alias("refers_to"),
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TOKENIZER,
) -> DataFrame:
    """Write token ids to indexed binary shards, then read each document back by key."""
    store_path = _folder(spark, output_dir, "token_store")
    store = TokenStore.write(
        _read_texts(spark, data_dir), store_path, tokenizer, STORE_EOS_ID
    )
    return store.fetch(store.keys()).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and report which prose rules it fails."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    quality_df = assess_quality(ensure_parallelism(_read_texts(spark, data_dir)))
    return quality_df.select(
        "doc_id", *REPORTED_COUNTS, base_failed, "kept", "failed_rules"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(ensure_parallelism(_read_texts(spark, data_dir)))
    return clusters.select(
        "doc_id",
        _to_hex(col("fingerprint")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def find_exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add documents to the deduplication index and flag the one kept for each distinct text."""
    return (
        TextIndex(spark, _folder(spark, output_dir, "text_index"))
        .add(_read_texts(spark, data_dir))
        .drop("text_hash")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity lexicon on two thirds of the labels and score every document with it."""
    scored_df = train_toxicity_lexicon(spark, data_dir).score(
        ensure_parallelism(_read_texts(spark, data_dir))
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "n_hits"
    )


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TOKENIZER,
) -> DataFrame:
    """Count tokens per document, tokenizing only texts missing from the cache in the output directory."""
    cache = TokenCountCache(
        spark, _folder(spark, output_dir, "token_counts"), tokenizer
    )
    return cache.count(_read_texts(spark, data_dir)).withColumn(
        "over_limit", col("n_tokens") > TOKEN_LIMIT
    )


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TOKENIZER,
) -> DataFrame:
    """Split documents into training sequences with power-of-two lengths and return the sequence metadata."""
    docs = ensure_parallelism(_read_texts(spark, data_dir))
    buckets_path = _folder(spark, output_dir, "length_buckets")
    return (
        LengthBuckets.write(
            docs, buckets_path, tokenizer, PACKING_EOS_ID, SEQUENCE_TOKENS
        )
        .listing()
        .drop("ids")
    )


def round_trip_byte_pairs(
    spark: SparkSession, data_dir: str, tokenizer: str = RANK_FILE
) -> DataFrame:
    """BPE-encode and decode each document, returning digests of the token ids and the decoded text."""
    codec = BytePairCodec(spark, tokenizer)
    encoded_df = codec.encode(ensure_parallelism(_read_texts(spark, data_dir))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    return (
        codec.decode(encoded_df)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for credentials and report the position and score of each candidate."""
    docs = ensure_parallelism(
        DOCUMENTS.read(spark, data_dir, "doc_id", "text", "source")
    )
    scanned_df = train_secret_forest(spark, data_dir).scan(docs, "source")
    return scanned_df.select(
        "doc_id",
        size("findings").cast("long").alias("n_candidates"),
        size(F.filter("findings", lambda finding: finding["is_secret"]))
        .cast("long")
        .alias("n_secrets"),
        "findings",
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DOCUMENTS.read(spark, data_dir, "doc_id", "text")


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or create_scratch_folder(spark)}/{name}"


def _to_hex(bits: Column) -> Column:
    return lower(lpad(F.hex(bits), 16, "0"))
