"""Similarity search over word and product embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_size, coalesce, col

from shelfwise.operators.embeddings import WordVectors
from shelfwise.operators.neighbours import (
    all_exact_neighbours,
    approximate_neighbours,
    exact_neighbours,
)
from shelfwise.sources.workspace import ScratchTable


def synonyms(words: DataFrame, word_vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return each distinct ``word`` with its ``vector`` and exact nearest neighbours, most similar first.

    A word is never its own neighbour. Out-of-vocabulary words get a null vector and empty lists.
    """
    words_df = words.join(word_vectors, "word", "left")
    queries_df = words_df.where(col("vector").isNotNull())
    neighbours_df = exact_neighbours(
        queries_df.toDF("id", "vector"), word_vectors.toDF("id", "vector"), k
    )
    return _with_synonyms(words_df, neighbours_df)


def find_all_synonyms(word_vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return the same result as ``synonyms`` for every word in the vocabulary."""
    return _with_synonyms(
        word_vectors, all_exact_neighbours(word_vectors.toDF("id", "vector"), k)
    )


def find_nearest_products(
    titles: DataFrame, words: WordVectors, k: int = 10
) -> DataFrame:
    """Return the ``title_vector`` and approximate nearest neighbours of each ``asin`` with an in-vocabulary title word."""
    embedded_df = words.embed_products(titles).where(col("known_count") > 0)
    products_df = ScratchTable(embedded_df.select("asin", "title_vector")).rows
    neighbours_df = approximate_neighbours(products_df.toDF("id", "vector"), k)
    joined_df = products_df.join(
        neighbours_df.withColumnRenamed("id", "asin"), "asin", "left"
    )
    return joined_df.select(
        "asin", "title_vector", *_neighbour_columns("neighbour_count", "neighbours")
    )


def _with_synonyms(words: DataFrame, neighbours: DataFrame) -> DataFrame:
    joined_df = words.join(neighbours.withColumnRenamed("id", "word"), "word", "left")
    return joined_df.select(
        "word", "vector", *_neighbour_columns("synonym_count", "synonyms")
    )


def _neighbour_columns(count_name: str, list_name: str) -> list[Column]:
    neighbours, similarities = (
        coalesce(name, array()) for name in ("neighbours", "similarities")
    )
    return [
        array_size(neighbours).alias(count_name),
        neighbours.alias(list_name),
        similarities.alias("similarities"),
    ]
