"""Word2Vec training on product titles and mean-pooled title embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, explode, get

from shelfwise.functions.numbers import SEED, total
from shelfwise.functions.text import title_tokens
from shelfwise.operators.embedding_tasks import mean_vectors
from shelfwise.operators.joins import aggregate_array_lookup, lookup_join
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import CountedFrame, ScratchTable

MIN_COUNT = 100
TRAINING_PARTITIONS = 4

# Broadcast models with up to this many weights (about 250 MB including the vocabulary). Larger models use a join.
MAX_BROADCAST_NUMBERS = 16_000_000


@dataclass(frozen=True)
class EmbeddingSettings:
    """Word2Vec training parameters.

    Each of the ``partitions`` trains a copy of the model on its subset of the titles, and the copies are
    averaged. More partitions train faster, but each needs enough text: about ten million tokens.
    """

    size: int = 16
    window: int = 5
    min_count: int = MIN_COUNT
    seed: int = SEED
    partitions: int = TRAINING_PARTITIONS


def build_vocabulary(titles: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return ``word`` and ``occurrences`` for tokens that occur at least ``min_count`` times across all titles."""
    words = titles.select(explode(title_tokens(col("title"))).alias("word"))
    return (
        words.groupBy("word")
        .agg(count("*").alias("occurrences"))
        .where(col("occurrences") >= min_count)
    )


@dataclass(frozen=True)
class WordVectors:
    """An embedding table of ``word`` and ``vector``, with its vocabulary size and vector size."""

    table: DataFrame
    word_count: int
    size: int

    @classmethod
    def fit(
        cls, titles: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
    ) -> WordVectors:
        """Train skip-gram vectors on all titles, one for each word that ``build_vocabulary`` returns."""
        word2vec = Word2Vec(
            inputCol="tokens",
            vectorSize=settings.size,
            windowSize=settings.window,
            minCount=settings.min_count,
            seed=settings.seed,
            numPartitions=settings.partitions,
        )
        try:
            model = word2vec.fit(
                titles.select(title_tokens(col("title")).alias("tokens"))
            )
        except IllegalArgumentException:
            # Word2Vec raises on an empty vocabulary. Checking up front would add a scan to every run.
            if not build_vocabulary(titles, settings.min_count).isEmpty():
                raise
            return cls(
                create_local_df(
                    titles.sparkSession, [], "word string, vector array<double>"
                ),
                0,
                settings.size,
            )
        vectors = ScratchTable(
            model.getVectors().select("word", vector_to_array("vector").alias("vector"))
        )
        return cls(vectors.rows, vectors.row_count, settings.size)

    @classmethod
    def of(cls, table: DataFrame) -> WordVectors:
        """Create a model from a previously saved embedding table."""
        word_count, vector_size = table.agg(count("*"), F.max(F.size("vector"))).first()
        return cls(table, word_count, vector_size or EmbeddingSettings.size)

    def embed_titles(self, df: DataFrame) -> DataFrame:
        """Add ``token_count``, ``known_count`` and ``title_vector`` to every row.

        The vector is the mean over all tokens, with out-of-vocabulary words treated as zero vectors.
        If the model is small enough to broadcast, titles are not sorted or shuffled.
        """
        tokens = title_tokens(col("title"))
        if not self._is_small:
            tokenized = df.withColumn("_tokens", tokens)
            return aggregate_array_lookup(
                tokenized, "_tokens", self.table, "word", **self._pooling()
            )
        arrow_table = self.table.toArrow()
        word_to_index = {
            word: index for index, word in enumerate(arrow_table["word"].to_pylist())
        }
        vectors = (
            arrow_table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, self.size)
        )
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (word_to_index, vectors)
        )

        @arrow_udf("token_count int, known_count int, title_vector array<double>")
        def embed(token_lists: pa.Array) -> pa.Array:
            return mean_vectors(token_lists, *broadcast_model.value)

        return (
            df.withColumn("_embedded", embed(tokens))
            .select("*", "_embedded.*")
            .drop("_embedded")
        )

    def embed_products(self, df: DataFrame) -> DataFrame:
        """Compute the ``embed_titles`` columns per non-null ``asin``, pooling the tokens of all its titles."""
        valid_df = df.where(col("asin").isNotNull())
        tokens = valid_df.select(
            "asin", explode(title_tokens(col("title"))).alias("word")
        )
        pooling_aggs = [
            aggregate.alias(name) for name, aggregate in self._pooling().items()
        ]
        joined = lookup_join(
            tokens,
            CountedFrame(self.table, self.word_count),
            "word",
            counted_small=self._is_small,
        )
        return joined.groupBy("asin").agg(*pooling_aggs)

    @property
    def _is_small(self) -> bool:
        return self.word_count * self.size <= MAX_BROADCAST_NUMBERS

    def _pooling(self) -> dict[str, Column]:
        means = [total(get("vector", dim)) / count("*") for dim in range(self.size)]
        return {
            "token_count": count("*").cast("int"),
            "known_count": count("vector").cast("int"),
            "title_vector": array(*means),
        }
