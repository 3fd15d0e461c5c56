"""Shared schemas and helpers for operator inputs: tables with ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from shelfwise.operators.joins import lookup_join
from shelfwise.sources.inputs import InputTable
from shelfwise.sources.workspace import ScratchTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = InputTable(
    "labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"}
)
PAGES = InputTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def sanitize_utf8(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can read the text."""
    return make_valid_utf8(text_or_empty(column))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid name collisions with output columns."""
    return docs.select("doc_id", sanitize_utf8().alias("text"))


def estimate_source_bytes(docs: DataFrame) -> int:
    """Estimate the size of the source tables from plan statistics, without a scan. Unknown sizes are skipped."""
    default_size = (
        docs.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = docs._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition a direct file scan by ``doc_id`` if it would otherwise leave most cores idle.

    A Parquet row group is read by a single task, which would then also do all the expensive text processing.
    This always shuffles less than one file split per core; larger tables are returned unchanged.
    """
    spark = docs.sparkSession
    cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    splits = estimate_source_bytes(docs) / split_bytes
    return (
        docs.repartition(cores, "doc_id")
        if splits < cores / 2 and len(docs.inputFiles()) < cores / 2
        else docs
    )


def id_type(docs: DataFrame) -> str:
    """Return the SQL type of ``doc_id``."""
    return docs.schema["doc_id"].dataType.simpleString()


def text_hash() -> Column:
    """Hash the text to distinguish rows that share a ``doc_id``."""
    return xxhash64(text_or_empty()).alias("text_hash")


def alias_columns_by_position(docs: DataFrame) -> list[Column]:
    """Alias all columns as ``_0``, ``_1``, ... so they cannot collide with an operator's own columns."""
    return [
        col(f"`{name.replace('`', '``')}`").alias(f"_{index}")
        for index, name in enumerate(docs.columns)
    ]


def restore_columns(docs: DataFrame, **overrides: Column) -> list[Column]:
    """Undo ``alias_columns_by_position``, replacing the values of any columns named in ``overrides``."""
    return [
        overrides.get(name, col(f"_{index}")).alias(name)
        for index, name in enumerate(docs.columns)
    ]


def filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows flagged as ``kept`` in ``dedup_results``, preserving all columns.

    Rows are joined and deduplicated on ``doc_id`` and ``text_hash``. The lookup table only holds keys
    with rows to drop, so texts are not shuffled as long as that table is small.
    """
    join_key = struct("doc_id", "text_hash").alias("identity")
    key_stats = dedup_results.groupBy(join_key).agg(
        bool_or("kept").alias("stays"), count("*").alias("repeats")
    )
    lookup = ScratchTable(
        key_stats.where(~col("stays") | (col("repeats") > 1)),
        repeated=count_if("stays"),
    )
    keyed_docs = docs.select(
        struct("doc_id", text_hash()).alias("identity"),
        *alias_columns_by_position(docs),
    )
    joined = lookup_join(
        keyed_docs, lookup, "identity", skewed_like=dedup_results.select(join_key)
    )
    kept_docs = joined.where(col("stays").isNull())
    if lookup.metrics["repeated"]:
        kept_docs = kept_docs.unionByName(
            joined.where("stays").dropDuplicates(["identity"])
        )
    return kept_docs.select(restore_columns(docs))
