"""Assemble a product's numeric features, category and brand into a sparse Spark ML vector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
)

from shelfwise.functions.catalog import best_sales_rank, top_category
from shelfwise.functions.numbers import finite_or_null, zero_if_null
from shelfwise.functions.text import null_if_empty
from shelfwise.functions.vectors import sparse_vector
from shelfwise.operators.distributions import describe
from shelfwise.operators.encoding import CategoryDictionary
from shelfwise.operators.frames import union_all
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ratings import with_ratings
from shelfwise.session import run_concurrently
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import CountedFrame

NUMERIC_FEATURES = ("mean_rating", "count_rating", "best_sales_rank", "price")
CATEGORICAL_FEATURES = ("category", "brand")


@dataclass(frozen=True)
class VectorLayout:
    """Feature vector layout: ``NUMERIC_FEATURES``, then a one-hot block for each of the ``CATEGORICAL_FEATURES``.

    Values within each block are ordered by descending frequency.
    """

    median_price: float | None
    dictionaries: dict[str, CategoryDictionary]

    @classmethod
    def fit(cls, products: DataFrame) -> VectorLayout:
        """Compute the median price for imputation and fit a dictionary for each categorical feature."""
        flat_df = _flatten_products(products)
        fit_tasks = [
            lambda name=name: CategoryDictionary.fit(
                flat_df.select(name).toDF("category")
            )
            for name in CATEGORICAL_FEATURES
        ]
        median, *dictionaries = run_concurrently(
            products.sparkSession,
            [lambda: describe(flat_df, ["price"]).first().lower_median, *fit_tasks],
        )
        return cls(median, dict(zip(CATEGORICAL_FEATURES, dictionaries)))

    @property
    def size(self) -> int:
        return len(NUMERIC_FEATURES) + sum(
            dictionary.size for dictionary in self.dictionaries.values()
        )

    def legend(self) -> DataFrame:
        """Map each vector ``position`` to its ``feature`` name and, for categorical features, its ``value``."""
        categorical_dfs = [
            lookup.rows.withColumn("feature", lit(name))
            for name, lookup in self._places().items()
        ]
        numeric_rows = [
            {"position": position, "feature": name}
            for position, name in enumerate(NUMERIC_FEATURES)
        ]
        return union_all(
            [
                create_local_df(
                    categorical_dfs[0].sparkSession,
                    numeric_rows,
                    "position int, feature string",
                ),
                *categorical_dfs,
            ]
        )

    def assemble(self, products: DataFrame, reviews: DataFrame) -> DataFrame:
        """Return ``asin`` and ``features`` for each catalog row.

        Missing prices are imputed with the median, and remaining numeric nulls are stored as explicit
        zeros. A missing or unseen categorical value leaves its one-hot block all zeros.
        """
        flat_df = _flatten_products(products)
        enriched = with_ratings(flat_df, reviews).withColumn(
            "price", coalesce("price", lit(self.median_price))
        )
        for name, lookup in self._places().items():
            enriched = lookup_join(
                enriched,
                lookup.named(f"{name}_position", name),
                name,
                skewed_like=flat_df,
            )
        one_hot_indices = array_compact(
            array(*[f"{name}_position" for name in CATEGORICAL_FEATURES])
        )
        indices = concat(lit(list(range(len(NUMERIC_FEATURES)))), one_hot_indices)
        numeric_values = array(
            *[zero_if_null(name).cast("double") for name in NUMERIC_FEATURES]
        )
        values = concat(numeric_values, array_repeat(lit(1.0), F.size(one_hot_indices)))
        return enriched.select(
            "asin", sparse_vector(self.size, indices, values).alias("features")
        )

    def _places(self) -> dict[str, CountedFrame]:
        lookups, offset = {}, len(NUMERIC_FEATURES)
        for name, dictionary in self.dictionaries.items():
            positions = dictionary.entries.select(
                col("category_index") + offset, "category"
            ).toDF("position", "value")
            lookups[name], offset = (
                CountedFrame(positions, dictionary.size),
                offset + dictionary.size,
            )
        return lookups


def _flatten_products(products: DataFrame) -> DataFrame:
    return products.select(
        "asin",
        best_sales_rank().alias("best_sales_rank"),
        finite_or_null(col("price")).alias("price"),
        top_category().alias("category"),
        null_if_empty(col("brand")).alias("brand"),
    )
