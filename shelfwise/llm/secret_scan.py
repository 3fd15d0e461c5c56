"""Secret scanning: regexes extract candidates and a random forest filters out false positives.

The forest is trained with Spark ML and compiled to a single SQL expression. A scan is therefore a projection
of built-in functions, with no shuffle, no broadcast and no Python on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    expr,
    left,
    lit,
    posexplode,
    transform,
    when,
    zip_with,
)

from shelfwise.functions.numbers import SEED
from shelfwise.functions.structs import record
from shelfwise.llm.documents import (
    restore_columns,
    alias_columns_by_position,
    text_or_empty,
)
from shelfwise.llm.expressions import cumulative_sum
from shelfwise.llm.secret_candidates import (
    CONTEXT_CHARACTERS,
    DICTIONARY,
    split_on_candidates,
    features,
    candidate_context,
)

MASK = "[SECRET]"
VOTE_THRESHOLD = 0.5


def extract_findings_for_labelling(
    docs: DataFrame, path_column: str | None = None
) -> DataFrame:
    """Return one row per candidate, ready for ``SecretForest.fit`` once reviewers add the ``is_secret`` label."""
    candidates = _cut(docs, path_column, "doc_id").select(
        "*", posexplode("cut.values").alias("place", "value")
    )
    before, after = candidate_context(col("cut"), col("place"))
    context = before.alias("before"), left(after, lit(CONTEXT_CHARACTERS)).alias(
        "after"
    )
    return candidates.select("doc_id", "value", *context, "path")


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as one SQL expression per tree over the feature array ``f``, plus its word dictionary."""

    trees: tuple[str, ...]
    dictionary: Collection[str] = DICTIONARY

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Collection[str] = DICTIONARY,
        num_trees: int = 21,
        max_depth: int = 8,
    ) -> SecretForest:
        """Train on findings with columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

        Rows with a null value or label are dropped. Raises ``ValueError`` if no rows remain.
        """
        feature_columns = features(
            *map(col, ("value", "before", "after", "path")), dictionary
        )
        train_df = findings.dropna(subset=["value", "is_secret"]).select(
            array_to_vector(array(*feature_columns.values())).alias("features"),
            col("is_secret").cast("double").alias("label"),
        )
        try:
            if not train_df.persist().count():
                raise ValueError("There are no labelled findings to train on.")
            classifier = RandomForestClassifier(
                numTrees=num_trees,
                maxDepth=max_depth,
                featureSubsetStrategy="0.5",
                seed=SEED,
            )
            model = classifier.fit(train_df)
        finally:
            train_df.unpersist()
        return cls(
            tuple(
                _tree_node_to_sql(iter(tree.toDebugString.splitlines()[1:]))
                for tree in model.trees
            ),
            dictionary,
        )

    def score(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` column with the fraction of trees that classify each finding as a secret."""
        feature_columns = features(
            *map(col, ("value", "before", "after", "path")), self.dictionary
        )
        unscored_df = findings.drop("score")
        features_df = unscored_df.select(
            *alias_columns_by_position(unscored_df),
            _evaluate_once(array(*feature_columns.values()), "f"),
        )
        return features_df.select(
            *restore_columns(unscored_df), expr(self._vote_share).alias("score")
        )

    def scan(
        self, docs: DataFrame, path_column: str | None = None, mask: str = MASK
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``findings`` and ``redacted`` text, with secrets replaced by ``mask``.

        A finding holds the candidate's zero-based ``start`` and ``length`` in code points, its ``score``, and
        ``is_secret`` (true if at least half of the trees vote for it), but not the value itself. Null or empty
        text has no findings and is returned unchanged, and a null path is neutral. Text is never truncated.
        Rows are scanned independently of their ids, extra columns are ignored, and empty input produces empty output.
        """
        values = col("cut.values")
        gaps = col("cut.gaps")
        end_offsets = cumulative_sum(
            transform(
                values, lambda value, index: F.length(gaps[index]) + F.length(value)
            )
        )

        def build_finding(end: Column, index: Column) -> Column:
            length = F.length(values[index])
            score = col("scores")[index]
            return record(
                start=end - length,
                length=length,
                score=score,
                is_secret=score >= VOTE_THRESHOLD,
            )

        findings = transform(end_offsets, build_finding).alias("findings")
        scored_df = self._scored(_cut(docs, path_column, "doc_id"))
        return scored_df.select(
            "doc_id", findings, coalesce(_redact_text(mask), "text").alias("redacted")
        )

    def redact(
        self, docs: DataFrame, path_column: str | None = None, mask: str = MASK
    ) -> DataFrame:
        """Replace secrets in ``text`` with ``mask`` and update ``n_chars`` if present, keeping all rows and columns."""
        redacted_df = self._scored(
            _cut(docs, path_column, *alias_columns_by_position(docs))
        ).withColumn("redacted", _redact_text(mask))
        overrides = {"text": coalesce("redacted", "text")}
        if "n_chars" in docs.columns:
            redacted_length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
            overrides["n_chars"] = coalesce(
                redacted_length, restore_columns(docs)[docs.columns.index("n_chars")]
            )
        return redacted_df.select(restore_columns(docs, **overrides))

    @property
    def _vote_share(self) -> str:
        return f"({' + '.join(self.trees)}) / {len(self.trees)}"

    def _scored(self, df: DataFrame) -> DataFrame:
        def build_feature_array(value: Column, index: Column) -> Column:
            return array(
                *features(
                    value,
                    *candidate_context(col("cut"), index),
                    col("path"),
                    self.dictionary,
                ).values()
            )

        features_df = df.withColumn(
            "described", transform("cut.values", build_feature_array)
        )
        return features_df.select(
            "*",
            _evaluate_once(
                expr(f"transform(described, f -> {self._vote_share})"), "scores"
            ),
        )


def _cut(
    docs: DataFrame, path_column: str | None, *passthrough_columns: Column | str
) -> DataFrame:
    path = (col(path_column) if path_column else lit(None)).cast("string")
    return docs.select(
        *passthrough_columns,
        "text",
        path.alias("path"),
        _evaluate_once(split_on_candidates(text_or_empty()), "cut"),
    )


def _evaluate_once(value: Column, name: str) -> Column:
    """Wrap ``value`` in a single-row generator so the optimizer does not inline it at every reference."""
    return explode_outer(array(value)).alias(name)


def _redact_text(mask: str) -> Column:
    """Return the redacted text, or null if it contains no secrets."""
    masked_values = zip_with(
        "cut.values",
        "scores",
        lambda value, score: when(score >= VOTE_THRESHOLD, mask).otherwise(value),
    )
    redacted_text = concat_ws(
        "",
        zip_with(
            "cut.gaps", masked_values, lambda gap, value: concat_ws("", gap, value)
        ),
    )
    return when(array_max("scores") >= VOTE_THRESHOLD, redacted_text)


def _tree_node_to_sql(lines: Iterator[str]) -> str:
    """Convert one node of a Spark ML tree's debug string to SQL: an ``If``/``Else`` split or a ``Predict`` leaf."""
    line = next(lines).strip()
    if not (split_match := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return str(round(float(line.removeprefix("Predict:"))))
    left_sql = _tree_node_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_node_to_sql(lines)
    return f"IF(f[{split_match[1]}] <= {split_match[2]}D, {left_sql}, {right_sql})"
