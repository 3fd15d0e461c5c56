"""Byte-level BPE using a global shuffle of distinct words, so each word in the corpus is encoded only once.

1. Documents are pre-tokenized in blocks of several megabytes. Each block is dictionary-encoded: every
   position stores an index (slot) into the block's distinct words.
2. The distinct words are exploded and hash-partitioned, with one batch (parcel) per block and shard. Even
   a word that makes up a third of the corpus is shuffled only once per block, which avoids skew.
3. Each shard encodes its words, and the token ids are joined back to the blocks, which are bucketed
   and so need no shuffle. Each block then reassembles the ids in their original order.

Using one row per word occurrence would need two shuffles, each many times the size of the text.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, inline, lit, sort_array, struct

from shelfwise.llm.documents import id_type, select_id_and_text, estimate_source_bytes
from shelfwise.llm.tasks import broadcast_with_class
from shelfwise.llm.tasks.byte_pairs import RankFile
from shelfwise.llm.tasks.word_blocks import (
    assemble_blocks,
    encode_parcels,
    split_blocks,
)
from shelfwise.llm.vocabularies import read_vocabulary
from shelfwise.session import shuffle_partitions
from shelfwise.sources.bucketed import read_bucketed, write_bucketed
from shelfwise.sources.workspace import create_scratch_folder

# GPT-2's pre-tokenization regex.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Memory budget for a block's pre-tokens, which take about twice the size of their text.
BLOCK_BYTES = 24 << 20

# Each task holds its shard's distinct words in memory. Scaling the shard count with input size keeps that bounded.
SOURCE_BYTES_PER_SHARD = 256 << 20


def estimate_shard_count(
    docs: DataFrame, shard_bytes: int = SOURCE_BYTES_PER_SHARD
) -> int:
    """Use one shard per ``shard_bytes`` of input: at least the shuffle partition count, at most Spark's bucket limit."""
    spark = docs.sparkSession
    target_shards = max(
        math.ceil(estimate_source_bytes(docs) / shard_bytes), shuffle_partitions(spark)
    )
    return min(
        target_shards, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


class BytePairCodec:
    """BPE encoder and decoder backed by a ``.tiktoken`` rank file. Special tokens are not supported."""

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ):
        content = read_vocabulary(spark, rank_file)
        vocabulary = RankFile(content)
        if any(bytes([byte]) not in vocabulary.ranks for byte in range(256)):
            raise ValueError(f"{rank_file} does not have a token for every byte.")
        self.spark = spark
        self.pattern = pattern
        self._id_type = vocabulary.id_type
        self._rank_file = broadcast_with_class(spark, RankFile(content))

    def encode(
        self,
        docs: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        shard_bytes: int = SOURCE_BYTES_PER_SHARD,
    ) -> DataFrame:
        """Tokenize each row, returning ``doc_id`` and the token ``ids`` of all pattern matches, in order.

        Null or empty text yields no tokens. Long texts and words are never truncated, and merge ties are
        resolved leftmost first. Rows with a null or duplicate ``doc_id`` each get their own result, other
        columns are ignored, and empty input produces empty output. The size parameters only affect performance.
        """
        shards = estimate_shard_count(docs, shard_bytes)
        blocks = self._blocks(docs, shards, block_bytes)
        word_batches = blocks.select("block", inline("parcels")).repartitionById(
            shards, "shard"
        )
        encode = partial(encode_parcels, rank_file=self._rank_file)
        encoded = word_batches.mapInArrow(encode, "block bigint, shard int, ids binary")
        ids_in_shard_order = sort_array(collect_list(struct("shard", "ids")))["ids"]
        ids_by_block = (
            encoded.repartition(shards, "block")
            .groupBy("block")
            .agg(ids_in_shard_order.alias("answers"))
        )
        joined = blocks.join(ids_by_block.hint("merge"), "block", "left")
        assemble = partial(assemble_blocks, id_type=self._id_type)
        encoded_blocks = joined.select(
            "doc_ids", "word_counts", "slots", "shards", "answers"
        )
        return encoded_blocks.mapInArrow(
            assemble, f"doc_id {id_type(docs)}, ids array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace ``ids`` with a binary ``decoded`` column, using a map-side join against the vocabulary.

        The vocabulary has only one row per token, so it is broadcast. The result is null if the array is null
        or contains a null or unknown id. An existing ``decoded`` column is overwritten.
        """
        rank_file = self._rank_file
        df = encoded.drop("decoded")
        schema = df.drop("ids").withColumn("decoded", lit(None).cast("binary")).schema
        return df.mapInArrow(lambda batches: rank_file.value.decode(batches), schema)

    def _blocks(self, docs: DataFrame, shards: int, block_bytes: int) -> DataFrame:
        schema = (
            f"block bigint, doc_ids array<{id_type(docs)}>, word_counts array<int>, slots binary, shards binary, "
            "parcels array<struct<shard: int, words: binary>>"
        )
        split = partial(
            split_blocks, pattern=self.pattern, shards=shards, block_bytes=block_bytes
        )
        path = f"{create_scratch_folder(self.spark)}/blocks"
        write_bucketed(
            select_id_and_text(docs).mapInArrow(split, schema), path, "block", shards
        )
        return read_bucketed(self.spark, path, schema, "block", shards)
