"""Jobs for product titles: tokenization, word embeddings, synonyms and product similarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, broadcast, coalesce, col, count, lit

from shelfwise.functions import text
from shelfwise.operators.embeddings import (
    TRAINING_PARTITIONS,
    EmbeddingSettings,
    WordVectors,
    build_vocabulary,
)
from shelfwise.operators.frames import union_with_label
from shelfwise.operators.similarity import (
    find_all_synonyms,
    find_nearest_products,
    synonyms,
)
from shelfwise.sources import files
from shelfwise.sources.inputs import PROCESSED_PRODUCTS, PRODUCTS
from shelfwise.sources.local import create_local_df
from shelfwise.sources.outputs import OutputFolder
from shelfwise.sources.workspace import scratch_scope

QUERY_WORDS = ("red", "gear", "small")


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and tokenize every title for word vector training."""
    products = PROCESSED_PRODUCTS.read(spark, data_dir)
    return products.select("asin", text.title_tokens(col("title")).alias("title_array"))


def title_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the title words that meet the vocabulary's minimum frequency, with their counts."""
    return build_vocabulary(PROCESSED_PRODUCTS.read(spark, data_dir))


def title_vectors(
    spark: SparkSession, data_dir: str, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """Train word vectors on all titles and embed each title as the mean of its word vectors."""
    titles = PROCESSED_PRODUCTS.read(spark, data_dir, "asin", "title")
    return _fit_word_vectors(titles, partitions).embed_titles(titles)


def word_synonyms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Train and save word vectors, and return each word with its vector and ten nearest neighbors."""
    titles = PROCESSED_PRODUCTS.read(spark, data_dir, "title")
    table = OutputFolder.of(spark, data_dir, output_dir).table("word_vectors")
    return find_all_synonyms(
        table.replace(
            _fit_word_vectors(titles, partitions).table,
            origin=files.fingerprint_input_files(titles),
        )
    )


def reuse_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    words: Sequence[str] = QUERY_WORDS,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Embed the nested catalog's titles and look up synonyms using the saved word vectors.

    Vectors are trained on the processed catalog if the output directory has none. Vectors in the default
    output directory are also retrained when the processed catalog's files have changed.
    """
    table = OutputFolder.of(spark, data_dir, output_dir).table("word_vectors")
    if not (output_dir and table.exists()):
        train_df = PROCESSED_PRODUCTS.read(spark, data_dir, "title")
        if table.origin() != (fingerprint := files.fingerprint_input_files(train_df)):
            table.replace(
                _fit_word_vectors(train_df, partitions).table, origin=fingerprint
            )
    model = WordVectors.of(table.read())

    synonyms_df = synonyms(_create_words_df(spark, words), model.table).drop(
        "vector", "synonym_count"
    )
    vocab_df = model.table.join(
        broadcast(synonyms_df), "word", "left"
    ).withColumnRenamed("word", "item")
    titles = PRODUCTS.read(spark, data_dir, "title").select(
        text.title_or_unknown(col("title")).alias("title")
    )
    embeddings_df = model.embed_titles(titles.distinct()).withColumnsRenamed(
        {"title": "item", "title_vector": "vector"}
    )
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("synonyms", "similarities")
    ]
    combined_df = union_with_label(
        "kind", word=vocab_df.withColumn("known_count", lit(1)), title=embeddings_df
    )
    return combined_df.select("kind", "item", "known_count", "vector", *array_cols)


def similar_products(
    spark: SparkSession, data_dir: str, partitions: int = TRAINING_PARTITIONS
) -> DataFrame:
    """Find each product's ten approximate nearest neighbors by title embedding."""
    titles = PROCESSED_PRODUCTS.read(spark, data_dir)
    return find_nearest_products(titles, _fit_word_vectors(titles, partitions))


@scratch_scope()
def title_embedding_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    words: Sequence[str] = QUERY_WORDS,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Write an embedding for every title, and save the vocabulary size and ten synonyms per query word."""
    output = OutputFolder.of(spark, data_dir, output_dir)
    titles = PROCESSED_PRODUCTS.read(spark, data_dir, "asin", "title")
    model = _fit_word_vectors(titles, partitions)
    observation = Observation()
    output.table("title_vectors").replace(
        model.embed_titles(titles).observe(observation, count("*").alias("rows"))
    )
    report = synonyms(_create_words_df(spark, words), model.table).select(
        col("word").alias("query_word"),
        lit(observation.get["rows"]).cast("bigint").alias("count_total"),
        lit(model.word_count).cast("bigint").alias("size_vocabulary"),
        "synonym_count",
        "synonyms",
        "similarities",
    )
    return output.save_report(
        "title_embedding_report",
        report,
        lambda rows: _build_synonym_report(rows, words),
    )


def _fit_word_vectors(titles: DataFrame, partitions: int) -> WordVectors:
    return WordVectors.fit(titles, EmbeddingSettings(partitions=partitions))


def _create_words_df(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    return create_local_df(
        spark, [{"word": word} for word in dict.fromkeys(words)], "word string"
    )


def _build_synonym_report(rows: list[dict], words: Sequence[str]) -> dict:
    synonyms_by_word = {
        row["query_word"]: list(zip(row["synonyms"], row["similarities"]))
        for row in rows
    }
    return {
        "count_total": rows[0]["count_total"],
        "size_vocabulary": rows[0]["size_vocabulary"],
        "query_words": list(words),
        **{
            f"word_{index}_synonyms": synonyms_by_word[word]
            for index, word in enumerate(words)
        },
    }
