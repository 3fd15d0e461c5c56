"""Token counting backed by a content-hash cache, so each text is encoded only once per tokenizer version."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2, unhex

from shelfwise.llm.documents import sanitize_utf8, text_or_empty
from shelfwise.llm.tasks import broadcast_with_class
from shelfwise.llm.tasks.arrays import iter_text_chunks
from shelfwise.llm.vocabularies import load_encoder
from shelfwise.operators.joins import anti_join_aggregated, lookup_join
from shelfwise.sources import files
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import ScratchTable

CACHE_ENTRY_SCHEMA = "digest binary, n_tokens bigint"


class TokenCountCache:
    """Parquet cache of token counts, keyed by the text's SHA-256 and partitioned by tokenizer version.

    The cache is append-only and its entries are independent, so interrupted or concurrent runs
    leave it valid, at worst with duplicate entries.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer: str):
        self.spark = spark
        self.encoder = load_encoder(spark, tokenizer)
        self.folder = f"{path}/tokenizer={self.encoder.version}"

    def entries(self) -> DataFrame:
        """Return the cached ``digest`` and ``n_tokens`` entries for this tokenizer version."""
        if not files.exists(self.spark, self.folder):
            return create_local_df(self.spark, [], CACHE_ENTRY_SCHEMA)
        return self.spark.read.schema(CACHE_ENTRY_SCHEMA).parquet(self.folder)

    def count(
        self, docs: DataFrame, normalise: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return ``doc_id``, ``n_bytes`` of the raw text and ``n_tokens`` of the normalised text for each row.

        Default normalisation only replaces null text with an empty string and repairs invalid UTF-8, since
        anything more could change the count. ``normalise`` adds a custom step. Texts are never truncated.
        Rows with null or duplicate ids are each counted, other columns are ignored, and empty input
        returns an empty result.
        """
        normalised_text = sanitize_utf8(
            normalise(text_or_empty()) if normalise else "text"
        )
        texts = docs.select(
            "doc_id",
            octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            normalised_text.alias("text"),
        )
        hashed_texts = texts.withColumn("digest", unhex(sha2("text", 256)))
        doc_digests = ScratchTable(hashed_texts.drop("text")).rows
        cache_misses = ScratchTable(
            anti_join_aggregated(
                doc_digests.select("digest").distinct(), self._counts(), "digest"
            )
        )
        if cache_misses.row_count:
            # Each task deduplicates before the shuffle, so a heavily duplicated text does not become a hot key.
            unique_texts = hashed_texts.select("digest", "text").dropDuplicates(
                ["digest"]
            )
            self._encoded(
                unique_texts.join(cache_misses.rows, "digest", "left_semi")
            ).write.mode("append").parquet(self.folder)
        cache_misses.discard()
        return lookup_join(doc_digests, self._counts(), "digest").select(
            "doc_id", "n_bytes", "n_tokens"
        )

    def _counts(self) -> DataFrame:
        return self.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))

    def _encoded(self, texts: DataFrame) -> DataFrame:
        broadcast_encoder = broadcast_with_class(self.spark, self.encoder)

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_chunks(batches):
                _, offsets = broadcast_encoder.value.encode(batch["text"])
                yield pa.record_batch(
                    {"digest": batch["digest"], "n_tokens": np.diff(offsets)}
                )

        return texts.mapInArrow(count_tokens, CACHE_ENTRY_SCHEMA)
