"""Toxicity scoring with a weighted lexicon.

Text is normalised to undo digit substitutions and Cyrillic homoglyphs, then matched against all
phrases at once. The weights of matches outside exception phrases are summed and divided by the
text length, and a logistic function maps that density to a score. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    least,
    lit,
    sqrt,
    xxhash64,
)

from shelfwise.functions.numbers import SEED, total
from shelfwise.llm.documents import select_id_and_text, sanitize_utf8
from shelfwise.llm.tasks import broadcast_with_class
from shelfwise.llm.tasks.lexicon_matching import LexiconMatcher, word_evidence
from shelfwise.sources.workspace import ScratchTable

THRESHOLD = 0.7

# Harmless English phrases that contain a word which is also used as an insult or a threat.
EXCEPTION_PHRASES = (
    "garbage can",
    "garbage collection",
    "garbage collector",
    "garbage truck",
    "trash bag",
    "trash can",
    "pond scum",
    "soap scum",
    "clown fish",
    "circus clown",
    "idiot proof",
    "dummy variable",
    "dumb terminal",
    "jerk chicken",
    "knee jerk",
    "guinea pig",
    "lab rat",
    "kill switch",
    "kill time",
    "killer whale",
)

# Added to every word count so that a single match cannot dominate the score of a short text.
SMOOTHING_WORDS = 50

# Priors for learning word weights: the expected number of toxic words, and the probability that a text
# containing one is toxic, expressed as an interpolation factor between the base rate and 1.
EXPECTED_TERMS = 100
TERM_STRENGTH = 0.9


@dataclass(frozen=True)
class Lexicon:
    """Positively weighted phrases, exception phrases, and logistic coefficients that map density to a score.

    With the default coefficients, a text scores 0.7 at about one match of weight 1 in 270 words.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = EXCEPTION_PHRASES
    intercept: float = -4.0
    slope: float = 80.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        exceptions: Collection[str] = EXCEPTION_PHRASES,
        max_examples: int = 500_000,
        max_terms: int = 100_000,
    ) -> Lexicon:
        """Learn terms, weights and logistic coefficients from documents whose ``labels.toxic`` is 0 or 1.

        Labels are downsampled to at most ``max_examples`` by id hash and broadcast to avoid shuffling
        the text. Null labels are ignored, and an id with conflicting labels is treated as toxic.
        If either class has no examples, the lexicon is empty and classifies no text as toxic.
        """
        doc_labels = (
            labels.where(col("toxic").isNotNull())
            .groupBy("doc_id")
            .agg((F.max("toxic") > 0).alias("toxic"))
        )
        sampled_labels = sample_by_id(doc_labels, max_examples)
        examples = ScratchTable(
            select_id_and_text(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .select("text", "toxic")
        )
        lexicon = cls(_learn_weights(examples.rows, max_terms), tuple(exceptions))
        fitted = lexicon._calibrated(examples.rows) if lexicon.weights else lexicon
        examples.discard()
        return fitted

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hits`` and a ``score`` from 0 to 1 for each row.

        The score depends only on the text. Texts without a match, including null or empty ones, get the
        minimum score. Texts are never truncated. Rows with null or duplicate ids are each scored, other
        columns are ignored, and empty input returns an empty result.
        """
        match_stats = docs.select("doc_id", self._matches(docs).alias("found"))
        return match_stats.select(
            "doc_id",
            "found.n_words",
            "found.n_hits",
            self._score(col("found")).alias("score"),
        )

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, with their columns unchanged."""
        return docs.where(self._score(self._matches(docs)) < threshold)

    def _matches(self, docs: DataFrame) -> Column:
        broadcast_matcher = broadcast_with_class(
            docs.sparkSession, LexiconMatcher(self.weights, self.exceptions)
        )

        @arrow_udf("n_words bigint, n_hits bigint, weight double")
        def match_lexicon(texts: pa.Array) -> pa.Array:
            return broadcast_matcher.value.match_all(texts)

        return match_lexicon(sanitize_utf8())

    def _score(self, match_stats: Column) -> Column:
        return _logistic(self.intercept + self.slope * _sqrt_density(match_stats))

    def _calibrated(self, examples: DataFrame) -> Lexicon:
        """Fit the coefficients to binned examples by Newton's method, with a weak L2 penalty towards the current values."""
        density_bin = F.round(
            least(_sqrt_density(self._matches(examples)), lit(1.0)), 3
        ).alias("level")
        bins = (
            examples.groupBy(density_bin).agg(count("*"), count_if("toxic")).collect()
        )
        bin_values, counts, toxic_counts = np.array(sorted(bins), float).T
        features = np.column_stack([np.ones_like(bin_values), bin_values])
        prior_coefs = np.array([self.intercept, self.slope])
        coefs = np.zeros(2)
        l2_penalty = np.diag(4 / prior_coefs**2)
        for _ in range(50):
            predicted = (1 + np.tanh(features @ coefs / 2)) / 2
            gradient = features.T @ (counts * predicted - toxic_counts) + l2_penalty @ (
                coefs - prior_coefs
            )
            coefs -= np.linalg.solve(
                features.T * (counts * predicted * (1 - predicted)) @ features
                + l2_penalty,
                gradient,
            )
        return replace(
            self, intercept=min(float(coefs[0]), 0.0), slope=max(float(coefs[1]), 0.0)
        )


def sample_by_id(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` rows with the lowest ``doc_id`` hashes. Ids are assumed to be unique.

    A sort with a limit sends the top rows of every partition to a single task. Pre-filtering on the
    hash keeps that task's input close to ``size`` rows regardless of the total row count.
    """
    id_hash = xxhash64(lit(SEED), "doc_id")
    # Oversample by ten standard deviations so that enough rows pass the filter.
    fraction = (size + 10 * math.sqrt(size) + 100) / max(df.count(), 1)
    return df.where(id_hash / 2.0**64 + 0.5 <= fraction).orderBy(id_hash).limit(size)


def _learn_weights(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return words that are more likely toxic than not, weighted by posterior probability and predictive strength.

    Toxic occurrences count once per distinct context, so duplicates of one text do not make all its words toxic.
    """
    evidence = examples.mapInArrow(
        word_evidence, "word string, clean bigint, context bigint"
    )
    word_counts = evidence.groupBy("word").agg(
        F.sum("clean").alias("clean"), count_distinct("context").alias("toxic")
    )
    word_stats = ScratchTable(word_counts, clean=total("clean"), toxic=total("toxic"))
    weights = {}
    if word_stats.metrics["clean"] and word_stats.metrics["toxic"]:
        clean_count = col("clean")
        toxic_count = col("toxic")
        base_rate = word_stats.metrics["toxic"] / (
            word_stats.metrics["clean"] + word_stats.metrics["toxic"]
        )
        term_rate = base_rate + TERM_STRENGTH * (1 - base_rate)
        log_prior = math.log(min(EXPECTED_TERMS / word_stats.row_count, 0.01))
        log_odds = (
            log_prior
            + toxic_count * math.log(term_rate / base_rate)
            + clean_count * math.log(1 - TERM_STRENGTH)
        )
        strength = (toxic_count / (toxic_count + clean_count) - base_rate) / (
            1 - base_rate
        )
        terms = (
            word_stats.rows.where(log_odds > 0)
            .orderBy(log_odds.desc(), "word")
            .limit(max_terms)
        )
        weights = dict(terms.select("word", _logistic(log_odds) * strength).collect())
    word_stats.discard()
    return weights


def _sqrt_density(match_stats: Column) -> Column:
    """Return the square root of the match density, which spreads out the low values near the decision boundary."""
    return sqrt(match_stats["weight"] / (match_stats["n_words"] + SMOOTHING_WORDS))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
