"""Hyperparameter search over the depth of a rating tree.

Trees are grown greedily, so on the same rows the depth-5 tree is the depth-12 tree truncated at
depth 5. All candidate depths therefore come from one fit and are scored in one pass. This takes
12 passes over the examples, where separate fits of depths 5, 7, 9 and 12 would take 33.
"""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from shelfwise.functions.numbers import NUM_FOLDS, SEED
from shelfwise.operators.examples import example_fold
from shelfwise.operators.trees import RatingTree
from shelfwise.session import run_concurrently
from shelfwise.sources.local import create_local_df

CANDIDATE_DEPTHS = (5, 7, 9, 12)


@dataclass(frozen=True)
class DepthSearch:
    """Results of comparing several tree depths on the same train/validation split."""

    deepest: RatingTree
    valid_rows: int
    valid_rmse: Mapping[int, float | None]

    @classmethod
    def run(
        cls,
        examples: DataFrame,
        held_out: Column,
        depths: Sequence[int] = CANDIDATE_DEPTHS,
    ) -> DepthSearch:
        """Fit on the usable examples that are not ``held_out``, and validate on those that are."""
        deepest_tree = RatingTree.fit(examples.where(~held_out), max(depths))
        return cls(
            deepest_tree,
            *deepest_tree.evaluate_depths(examples.where(held_out), depths),
        )

    @property
    def train_rows(self) -> int:
        """The total number of training and validation examples."""
        return self.deepest.train_rows + self.valid_rows

    @property
    def best_depth(self) -> int | None:
        """The depth with the lowest validation RMSE, or ``None`` if the training or validation set is empty."""
        return _select_best_depth(self.valid_rmse)

    @property
    def best_tree(self) -> RatingTree:
        """The best tree as validated, without refitting. Predicts null if there is no best depth."""
        return (
            RatingTree(None, {}, 0)
            if self.best_depth is None
            else self.deepest.limited_to(self.best_depth)
        )


def cross_validate_depths(
    examples: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return each depth's per-fold and mean validation RMSE, flagging the best depth as ``chosen``."""
    spark = examples.sparkSession
    fold = example_fold(num_folds, seed)
    searches = run_concurrently(
        spark,
        [
            partial(DepthSearch.run, examples, fold == fold_id, depths)
            for fold_id in range(num_folds)
        ],
    )
    all_folds_nonempty = all(search.valid_rows for search in searches)
    fold_rmse = {
        depth: (
            [search.valid_rmse[depth] for search in searches]
            if all_folds_nonempty
            else None
        )
        for depth in depths
    }
    mean_rmse = {
        depth: statistics.fmean(fold_rmse[depth]) if all_folds_nonempty else None
        for depth in depths
    }
    rows = [
        {
            "max_depth": depth,
            "train_rows": searches[0].train_rows,
            "fold_rmse": fold_rmse[depth],
            "mean_rmse": mean_rmse[depth],
            "chosen": depth == _select_best_depth(mean_rmse),
        }
        for depth in depths
    ]
    schema = "max_depth int, train_rows bigint, fold_rmse array<double>, mean_rmse double, chosen boolean"
    return create_local_df(spark, rows, schema)


def _select_best_depth(rmse_by_depth: Mapping[int, float | None]) -> int | None:
    """Return the depth with the lowest RMSE, preferring the smaller depth on ties."""
    scored_depths = [
        depth for depth in sorted(rmse_by_depth) if rmse_by_depth[depth] is not None
    ]
    return min(scored_depths, key=rmse_by_depth.get, default=None)
