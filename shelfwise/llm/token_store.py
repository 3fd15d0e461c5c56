"""Token ids stored in raw binary shards, with a minimal perfect hash index from document key to location.

The index is hash-partitioned by key, and each partition is built by one task. A lookup computes
the key's slot and compares the 64-bit fingerprint stored there, so unknown keys are rejected
without storing the keys themselves. The index takes 26 bytes per document.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfwise.llm.documents import id_type, select_id_and_text, text_hash
from shelfwise.llm.tasks import broadcast_with_class
from shelfwise.llm.tasks.token_files import (
    LOCATION_FIELDS,
    SharedFolder,
    TokenReader,
    write_index_part,
    write_shard,
)
from shelfwise.llm.vocabularies import load_encoder
from shelfwise.session import shuffle_partitions
from shelfwise.sources import files

KEYS_PER_INDEX_PART = 500_000
LOCATION_SCHEMA = "shard bigint, offset bigint, n_tokens bigint"


class TokenStore:
    """A directory of token ``shards``, ``index`` partitions and ``keys``. ``store.json`` marks it as complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None
    ) -> TokenStore:
        """Tokenize documents into a new directory, sorted by ascending ``doc_id`` (integer or string).

        Token ids take two bytes if the vocabulary fits, otherwise four. Null text is treated as empty, and
        texts are never truncated or split across shards. Rows with a null id cannot be fetched and are dropped.
        Rows with duplicate ids are all written, ordered by text hash, and the index points to the first. Other
        columns are ignored, and empty input produces an empty store.
        """
        spark = docs.sparkSession
        store = cls(docs.sparkSession, path)
        encoder = load_encoder(spark, tokenizer)
        token_dtype = "<u2" if max(encoder.highest_id, end_id or 0) < 1 << 16 else "<u4"
        for subdir in ("shards", "index"):
            files.make_folder(spark, f"{path}/{subdir}")

        valid_docs = select_id_and_text(docs).where(col("doc_id").isNotNull())
        # The tiebreaker columns let even exact duplicate rows spread across multiple shards.
        with_tiebreakers = valid_docs.select(
            "*", text_hash(), spark_partition_id().alias("origin")
        )
        sorted_docs = with_tiebreakers.repartitionByRange(
            "doc_id", "text_hash", "origin"
        ).sortWithinPartitions("doc_id", "text_hash")
        broadcast_encoder = broadcast_with_class(spark, encoder)
        shard_writer = partial(
            write_shard,
            folder=store._folder(),
            encoder=broadcast_encoder,
            end_id=end_id,
            id_type=token_dtype,
        )
        sorted_docs.mapInArrow(
            shard_writer, f"doc_id {id_type(docs)}, file string, {LOCATION_SCHEMA}"
        ).write.parquet(f"{path}/keys")

        locations = spark.read.parquet(f"{path}/keys")
        shard_sizes = locations.groupBy("shard", "file").agg(
            F.sum("n_tokens").alias("ids"), count("*").alias("documents")
        )
        shards = sorted(shard_sizes.collect())
        start_offsets = accumulate((shard.ids for shard in shards), initial=0)
        min_part_count = math.ceil(
            sum(shard.documents for shard in shards) / KEYS_PER_INDEX_PART
        )
        part_count = max(min_part_count, shuffle_partitions(spark))
        manifest = {
            "id_type": token_dtype,
            "tokenizer": encoder.version,
            "part_count": part_count,
            "shards": [
                (shard.shard, shard.file, start)
                for shard, start in zip(shards, start_offsets)
            ],
            "parts": store._write_index(locations, part_count),
        }
        files.write_json(spark, f"{path}/store.json", manifest)
        return store

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return self.spark.read.parquet(f"{self.path}/keys").select("doc_id")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``ids`` for each distinct requested ``doc_id`` found in the index.

        ``start`` is the document's global token offset across all shards. ``ids`` holds
        little-endian unsigned 32-bit integers.
        """
        reader = self.reader()
        # The reader is cheap to broadcast: it holds two small entries per task that wrote a file.
        broadcast_reader = broadcast_with_class(self.spark, reader)
        key_schema = f"doc_id {id_type(keys)}"
        hashed_keys = _with_hashes(
            keys.select("doc_id").where(col("doc_id").isNotNull()).distinct(),
            reader.part_count,
        )
        partitioned_keys = hashed_keys.repartition("part").sortWithinPartitions("part")
        locations = partitioned_keys.mapInArrow(
            lambda batches: broadcast_reader.value.locate(batches),
            f"{key_schema}, {LOCATION_SCHEMA}",
        )
        sorted_locations = locations.repartition("shard").sortWithinPartitions(
            "shard", "offset"
        )
        schema = f"{key_schema}, start bigint, n_tokens bigint, ids binary"
        return sorted_locations.mapInArrow(
            lambda batches: broadcast_reader.value.read(batches), schema
        )

    def reader(self) -> TokenReader:
        """Return a reader for constant-time lookups of single documents."""
        manifest = files.read_json(self.spark, f"{self.path}/store.json")
        shards = {shard: (file, start) for shard, file, start in manifest["shards"]}
        parts = {part: (file, key_count) for part, file, key_count in manifest["parts"]}
        return TokenReader(
            self._folder(), manifest["id_type"], manifest["part_count"], shards, parts
        )

    def _write_index(
        self, locations: DataFrame, part_count: int
    ) -> list[tuple[int, str, int]]:
        folder = self._folder()
        hash_columns = ("part", "locator", "fingerprint")
        first_locations = (
            _with_hashes(locations, part_count)
            .groupBy(*hash_columns)
            .agg(F.min(struct(*LOCATION_FIELDS)).alias("place"))
        )
        by_part = first_locations.select(*hash_columns, "place.*").groupBy("part")
        parts = by_part.applyInArrow(
            lambda keys: write_index_part(keys, folder),
            "part long, file string, keys long",
        )
        return sorted(map(tuple, parts.collect()))

    def _folder(self) -> SharedFolder:
        return SharedFolder(
            files.locate(self.spark, self.path)[1].toUri().toASCIIString()
        )


def _with_hashes(keys: DataFrame, part_count: int) -> DataFrame:
    """Add the same hashes that ``TokenReader.get`` computes. Spark seeds the second argument's hash with the first's."""
    key = col("doc_id").cast("string")
    hashed_keys = keys.withColumns(
        {"locator": xxhash64(key), "fingerprint": xxhash64(key, key)}
    )
    return hashed_keys.withColumn("part", shiftrightunsigned("locator", 1) % part_count)
