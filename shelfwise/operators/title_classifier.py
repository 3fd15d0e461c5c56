"""Naive Bayes classifier that predicts a product's category from the words in its title.

Each category's word frequencies are smoothed with the corpus frequencies (Jelinek and Mercer, 1980). A word
then adds nothing to the score of a category in which it never occurs, so the model is a sparse table and
scales to any number of words and categories.

Scoring produces one row (a vote) per title, word and category that uses the word. Frequent words account for nearly
all of these rows, so their weights are broadcast. Only the rows for rare words are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    log,
    log1p,
    md5,
    octet_length,
    regexp_extract_all,
    size,
    struct,
    unhex,
)

from shelfwise.functions.numbers import total
from shelfwise.functions.text import locale_neutral_lower, title_or_unknown
from shelfwise.operators.frames import union_all
from shelfwise.operators.joins import (
    join_many_to_many,
    lookup_join,
    estimate_partition_count,
)
from shelfwise.sources.workspace import ScratchTable

# Interpolation weight of the corpus frequencies in each category's smoothed word frequencies.
SMOOTHING = 0.5

# Size limit for broadcast weights, and per-row overhead beyond the word and category. Neither affects results.
MAX_BROADCAST_BYTES = 32 << 20
WEIGHT_BYTES = 64


@dataclass(frozen=True)
class TitleClassifier:
    """A fitted classifier whose ``weights`` table has one row per observed (``word``, ``category``) pair.

    ``commonest`` is the category with the most titles. Words whose ``uses`` exceed ``rare_uses`` are broadcast.
    ``candidates`` is the estimated number of categories to score per title.
    """

    weights: ScratchTable
    commonest: str | None
    most_titles: int | None
    rare_uses: int
    candidates: float

    @classmethod
    def fit(cls, examples: DataFrame) -> TitleClassifier:
        """Train on the ``title`` of every row whose ``category`` is neither null nor empty."""
        tokenized = examples.where(col("category") != "").select(
            "category", _words().alias("words")
        )
        sizes = tokenized.groupBy("category").agg(
            count("*").alias("titles"), F.sum(size("words")).alias("tokens")
        )
        majority_category = F.min(struct(-col("titles"), "category"))["category"]
        categories = ScratchTable(
            sizes,
            tokens=total("tokens"),
            titles=total("titles"),
            commonest=majority_category,
            most_titles=F.max("titles"),
        )
        occurrences = tokenized.select("category", explode("words").alias("word"))
        counts = ScratchTable(occurrences.groupBy("word", "category").count())
        word_totals = counts.rows.groupBy("word").agg(F.sum("count").alias("uses"))

        lift = col("count") / col("tokens") * categories.metrics["tokens"] / col("uses")
        joined = lookup_join(
            lookup_join(counts.rows, categories, "category"),
            word_totals,
            "word",
            skewed_like=counts.rows,
        )
        weight = log1p((1 - SMOOTHING) / SMOOTHING * lift).alias("weight")
        weights = ScratchTable(
            joined.select("word", "uses", "category", "titles", weight),
            counts,
            votes=total("uses"),
        )
        categories.discard()
        metrics = categories.metrics
        candidates = min(
            categories.row_count,
            1 + weights.metrics["votes"] / max(metrics["titles"], 1),
        )
        return cls(
            weights,
            metrics["commonest"],
            metrics["most_titles"],
            _compute_broadcast_cutoff(weights.rows),
            candidates,
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Add the most likely category as ``predicted_category``, breaking ties by ascending name.

        Each distinct lowercased title is scored once, so duplicate titles get the same prediction.
        """
        keyed = products.withColumn("_title", unhex(md5(_lower_title())))
        titles = ScratchTable(
            keyed.select("_title", _words().alias("words")).distinct()
        )
        score = F.round(F.sum("weight") + log(F.max("titles")), 9)
        scores = (
            self._votes(titles)
            .groupBy("_title", "category")
            .agg((-score).alias("order"))
        )
        best_category = F.min(struct("order", "category"))["category"].alias("_best")
        predictions = ScratchTable(
            scores.groupBy("_title").agg(best_category), replacing=titles
        )
        return (
            lookup_join(keyed, predictions, "_title")
            .withColumn("predicted_category", col("_best"))
            .drop("_title", "_best")
        )

    def _votes(self, titles: ScratchTable) -> DataFrame:
        """Return score contributions (``category``, its ``titles`` count and a ``weight``), partitioned by ``_title``."""
        is_rare = col("uses") <= self.rare_uses
        frequent, rare = (
            self.weights.rows.where(condition).drop("uses")
            for condition in (~is_rare, is_rare)
        )
        # Categories sharing no word with a title score by their prior alone, so only the majority one is a candidate.
        prior_columns = {
            "category": lit(self.commonest),
            "titles": lit(self.most_titles),
            "weight": lit(0.0),
        }
        contributions = titles.rows.withColumns(prior_columns)
        if self.rare_uses:
            words = titles.rows.select("_title", explode("words").alias("word"))
            rare_words = lookup_join(
                words,
                frequent.select("word").distinct(),
                "word",
                "left_anti",
                counted_small=True,
            )
            contributions = union_all(
                [
                    contributions,
                    join_many_to_many(rare_words, rare, "word").drop("word"),
                ]
            )
        partitioned = contributions.repartition(
            estimate_partition_count(
                contributions.sparkSession, titles.row_count * self.candidates
            ),
            "_title",
        )
        # Append a null word, which never matches in the join, so that every row also keeps its original contribution.
        exploded = partitioned.withColumn(
            "word", explode_outer(array_append("words", lit(None).cast("string")))
        )
        joined = exploded.alias("own").join(
            broadcast(frequent).alias("frequent"), "word", "left"
        )
        return joined.select(
            "_title",
            *[
                coalesce(f"frequent.{name}", f"own.{name}").alias(name)
                for name in prior_columns
            ],
        )


def _compute_broadcast_cutoff(weights: DataFrame) -> int:
    """The smallest number of uses such that the weights of all more frequent words fit ``MAX_BROADCAST_BYTES``."""
    size_bytes = F.sum(octet_length("word") + octet_length("category") + WEIGHT_BYTES)
    # With n word occurrences there are fewer than sqrt(2n) distinct frequencies, so the unpartitioned window is small.
    cumulative_bytes = F.sum("size").over(Window.orderBy(desc("uses")))
    sizes_by_frequency = (
        weights.groupBy("uses")
        .agg(size_bytes.alias("size"))
        .withColumn("filled", cumulative_bytes)
    )
    return (
        sizes_by_frequency.where(col("filled") > MAX_BROADCAST_BYTES)
        .agg(F.max("uses"))
        .first()[0]
        or 0
    )


def _lower_title() -> Column:
    return locale_neutral_lower(title_or_unknown(col("title")))


def _words() -> Column:
    return array_distinct(
        regexp_extract_all(_lower_title(), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
