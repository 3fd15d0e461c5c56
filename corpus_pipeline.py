"""Build training sequences from raw documents: filter toxicity, deduplicate, redact secrets and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the labels used to train the models.
All stages but the last preserve the columns of ``docs``, including extra ones. Null text is treated as
empty, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.documents import DOCUMENTS, filter_kept_documents
from shelfwise.llm.exact_dedup import TextIndex
from shelfwise.llm.jobs import PACKING_EOS_ID, SEQUENCE_TOKENS, TOKENIZER
from shelfwise.llm.models import train_secret_forest, train_toxicity_lexicon
from shelfwise.llm.packing import LengthBuckets
from shelfwise.llm.simhash import SimHashSettings, cluster_near_duplicates
from shelfwise.sources.workspace import (
    ScratchTable,
    create_scratch_folder,
    scratch_scope,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the trained toxicity lexicon scores below 0.7, including empty texts and duplicate rows."""
    return train_toxicity_lexicon(spark, sf_dir).keep_clean(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the smallest id. Duplicate rows are reduced to one."""
    return filter_kept_documents(
        docs, TextIndex(spark, f"{create_scratch_folder(spark)}/text_index").add(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster. Texts without words form one cluster."""
    return filter_kept_documents(
        docs, cluster_near_duplicates(docs, SimHashSettings(shingle_words=3, radius=3))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any rows. Rows with no credentials are unchanged."""
    return train_secret_forest(spark, sf_dir).redact(
        docs, "source" if "source" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token id sequences with power-of-two lengths. Empty text yields only the EOS id."""
    output_dir = f"{create_scratch_folder(spark)}/length_buckets"
    return LengthBuckets.write(
        docs, output_dir, TOKENIZER, PACKING_EOS_ID, SEQUENCE_TOKENS
    ).listing()


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next."""
    docs = DOCUMENTS.read(spark, sf_dir)
    checkpoint = None
    for _, stage in STAGES:
        with scratch_scope():
            checkpoint = ScratchTable(
                stage(spark, docs, sf_dir), replacing=checkpoint
            ).outlive_scope()
        docs = checkpoint.rows
    return docs
