"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A 2,600-token document is split into sequences of 1,024, 1,024, 512, 32 and 8 tokens. Sequences are
bucketed by length, so training batches drawn from a bucket need no padding or cross-document attention.
Each task writes the token ids it encodes directly to the bucket's partition directory, with no shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit, monotonically_increasing_id

from shelfwise.llm.documents import id_type, select_id_and_text
from shelfwise.llm.tasks import broadcast_with_class
from shelfwise.llm.tasks.pieces import cut_documents
from shelfwise.llm.vocabularies import load_encoder
from shelfwise.sources import files


class LengthBuckets:
    """A dataset of token sequences, partitioned by length under ``sequences/length=<n>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer: str,
        end_id: int,
        max_length: int = 1024,
    ) -> LengthBuckets:
        """Tokenize, split and write documents to a new directory. Each token belongs to exactly one sequence.

        ``end_id`` is appended to every document, so null or empty text yields one sequence of length 1.
        Long documents yield as many full-length sequences as needed. Rows with null or duplicate ids are
        packed normally, extra columns are ignored, and empty input produces no sequences.
        """
        if max_length < 1 or max_length.bit_count() != 1:
            raise ValueError("The greatest length must be a power of two.")
        spark = docs.sparkSession
        encoder = load_encoder(spark, tokenizer)
        split_documents = partial(
            cut_documents,
            encoder=broadcast_with_class(spark, encoder),
            end_id=end_id,
            max_length=max_length,
        )
        schema = f"doc_id {id_type(docs)}, start bigint, doc_tokens bigint, ids binary, length bigint"
        sequences = (
            select_id_and_text(docs)
            .mapInArrow(split_documents, schema)
            .withColumn("sequence_id", monotonically_increasing_id())
        )
        sequences.write.option("parquet.enable.dictionary#ids", "false").partitionBy(
            "length"
        ).parquet(f"{path}/sequences")
        metadata = {
            "schema": sequences.schema.toDDL(),
            "tokenizer": encoder.version,
            "end_id": end_id,
        }
        files.write_json(spark, f"{path}/buckets.json", metadata)
        return cls(spark, path)

    def sizes(self) -> dict[int, int]:
        """Return the number of sequences of each length."""
        return dict(self.sequences().groupBy("length").count().collect())

    def sequences(self) -> DataFrame:
        """Read ``sequence_id``, ``length``, ``ids`` and the source ``doc_id``, ``start`` offset and ``doc_tokens``.

        ``ids`` holds little-endian unsigned 32-bit integers. Sequence ids are unique and persisted, but not
        consecutive. Filtering on ``length`` prunes the scan to the matching partition.
        """
        schema = files.read_json(self.spark, f"{self.path}/buckets.json")["schema"]
        return self.spark.read.schema(schema).parquet(f"{self.path}/sequences")

    def listing(self) -> DataFrame:
        """List document segments with a CRC-32 of their token ids. Each fills one sequence, so ``offset`` is 0."""
        checksum = crc32("ids").alias("ids_crc32")
        offset = lit(0).cast("long").alias("offset")
        columns = (
            "doc_id",
            "start",
            "length",
            checksum,
            "doc_tokens",
            "sequence_id",
            offset,
            "ids",
        )
        return self.sequences().select(*columns)
