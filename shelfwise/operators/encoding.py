"""Categorical encoding: frequency-ordered indexing, one-hot encoding and PCA.

All encodings are derived from per-category row counts, so fitting scans the data once. The results
match ``StringIndexer``, ``OneHotEncoder(dropLast=False)`` and ``PCA``, which would need several
scans and hold all labels and their covariance matrix in a single process.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfwise.functions.vectors import one_hot, sparse_vector
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ordering import with_totals_before
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import CountedFrame

NUM_COMPONENTS = 15


@dataclass(frozen=True)
class PrincipalComponent:
    """A principal component's variance and an expression for each category's loading, given its dictionary entry."""

    variance: float
    loading: Column


@dataclass(frozen=True)
class CategoryDictionary:
    """A fitted mapping from categories to indices.

    ``entries`` holds ``category``, ``category_index`` and ``product_count``, and is the only state to persist.

    ``tiers`` pairs each distinct count with the number of categories that have it, in descending
    count order. There are fewer than sqrt(2 * row_count) tiers.
    """

    entries: DataFrame
    tiers: Sequence[tuple[int, int]]

    @classmethod
    def fit(cls, df: DataFrame) -> CategoryDictionary:
        """Index non-null ``category`` values from 0 by descending frequency, breaking ties by name."""
        categorized = df.where(col("category").isNotNull())
        counts = categorized.groupBy("category").agg(
            F.count("*").alias("product_count")
        )
        ranked = with_totals_before(
            counts, [desc("product_count"), asc("category")], earlier=lit(1)
        )
        index = col("earlier").cast("int").alias("category_index")
        return cls.of(ranked.rows.select("category", index, "product_count"))

    @classmethod
    def of(cls, entries: DataFrame) -> CategoryDictionary:
        """Create a dictionary from previously saved entries."""
        return cls(
            entries,
            sorted(
                map(tuple, entries.groupBy("product_count").count().collect()),
                reverse=True,
            ),
        )

    @property
    def size(self) -> int:
        """The number of categories."""
        return sum(num_categories for _, num_categories in self.tiers)

    @property
    def row_count(self) -> int:
        """The number of rows the dictionary was fitted on."""
        return sum(count * num_categories for count, num_categories in self.tiers)

    def with_shares(self) -> DataFrame:
        """Return the entries with each category's relative frequency as ``share``."""
        return self.entries.withColumn(
            "share", try_divide(col("product_count"), lit(self.row_count))
        )

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``status`` and ``category_index``. Missing and unseen categories both get index ``size``."""
        status = (
            when(col("category_index").isNotNull(), "known")
            .when(col("category").isNull(), "missing")
            .otherwise("unseen")
        )
        joined = lookup_join(
            df,
            CountedFrame(self.entries.select("category", "category_index"), self.size),
            "category",
        )
        return joined.withColumns(
            {
                "status": status,
                "category_index": coalesce("category_index", lit(self.size)),
            }
        )

    def encode(
        self,
        df: DataFrame,
        components: int = NUM_COMPONENTS,
        *,
        keep_unknown: bool = False,
        sparse: bool = False,
    ) -> DataFrame:
        """Add ``category_index``, ``category_one_hot`` and ``category_pca``.

        ``category_pca`` is the uncentred one-hot vector projected onto the top principal components.
        Rows without a known category are dropped, or kept with null encodings if ``keep_unknown`` is set.
        With ``sparse``, the one-hot vector is a Spark ML sparse vector instead of an array.
        """
        loadings = array(
            *[component.loading for component in self.components(components)]
        ).cast("array<double>")
        encodings = self.entries.select(
            "category", "category_index", loadings.alias("category_pca")
        )
        encoded = lookup_join(
            df,
            CountedFrame(encodings, self.size),
            "category",
            "left" if keep_unknown else "inner",
        )
        index = col("category_index")
        vector = (
            sparse_vector(self.size, array(index), lit([1.0]))
            if sparse
            else one_hot(index, self.size)
        )
        return encoded.withColumn("category_one_hot", when(index.isNotNull(), vector))

    def mean_vectors(self, components: int = NUM_COMPONENTS) -> DataFrame:
        """Return one row with the training row count and the mean one-hot and PCA vectors."""
        sorted_shares = sort_array(collect_list(struct("category_index", "share")))
        pca_means = [
            F.sum(col("share") * component.loading)
            for component in self.components(components)
        ]
        return self.with_shares().agg(
            lit(self.row_count).cast("bigint").alias("count_total"),
            sorted_shares["share"].alias("mean_vector_one_hot"),
            array(*pca_means).cast("array<double>").alias("mean_vector_pca"),
        )

    def explained_variance(self, components: int = NUM_COMPONENTS) -> DataFrame:
        """Return the variance and explained variance ratios of the top components with non-zero variance."""
        num_rows = self.row_count
        variances = [
            component.variance
            for component in self.components(components)
            if component.variance > 0
        ]
        scaled_total_variance = sum(
            num_categories * count * (num_rows - count)
            for count, num_categories in self.tiers
        )
        ratios = [
            variance * num_rows * (num_rows - 1) / scaled_total_variance
            for variance in variances
        ]
        records = [
            {
                "component": number,
                "variance": variance,
                "explained_share": ratio,
                "cumulative_share": cumulative_ratio,
            }
            for number, (variance, ratio, cumulative_ratio) in enumerate(
                zip(variances, ratios, accumulate(ratios)), 1
            )
        ]
        schema = "component int, variance double, explained_share double, cumulative_share double"
        return create_local_df(self.entries.sparkSession, records, schema)

    def components(
        self, num_components: int = NUM_COMPONENTS
    ) -> list[PrincipalComponent]:
        """Return the top principal components, at most one per category. Empty if fitted on fewer than two rows."""
        return (
            list(islice(self._components(), num_components))
            if self.row_count > 1
            else []
        )

    def _components(self) -> Iterator[PrincipalComponent]:
        """Yield all principal components in descending order of variance.

        With counts c over n rows, n - 1 times the covariance is diag(c) - c c'/n: a rank-one update
        of a diagonal matrix (Golub, "Some modified matrix eigenvalue problems", 1973). A count shared
        by m categories is therefore an eigenvalue of multiplicity m - 1, with the contrasts among
        those categories as eigenvectors. One more eigenvalue e lies between each count and the next
        lower one, with loadings proportional to c / (c - e). The last eigenvalue is 0.
        """
        counts, tier_sizes = (
            np.array(column, dtype=float) for column in zip(*self.tiers)
        )
        degrees_of_freedom = self.row_count - 1
        start_index = 0
        for tier, (count, num_categories) in enumerate(self.tiers):
            for rank in range(1, num_categories):
                yield PrincipalComponent(
                    count / degrees_of_freedom, _helmert_contrast(start_index, rank)
                )
            start_index += num_categories
            if tier + 1 < len(self.tiers):
                next_count = self.tiers[tier + 1][0]
                root_offset = _solve_secular_equation(
                    counts - next_count, tier_sizes * counts, count - next_count
                )
                norm = math.sqrt(
                    np.sum(
                        tier_sizes * (counts / (counts - next_count - root_offset)) ** 2
                    )
                )
                loading = (
                    col("product_count")
                    / (col("product_count") - next_count - root_offset)
                    / norm
                )
                yield PrincipalComponent(
                    (next_count + root_offset) / degrees_of_freedom, loading
                )
        yield PrincipalComponent(0.0, lit(1 / math.sqrt(self.size)))


def _solve_secular_equation(
    poles: np.ndarray, weights: np.ndarray, next_pole: float
) -> float:
    """Solve sum(weights / (poles - x)) = 0 by bisection between the poles 0 and ``next_pole``.

    The sum is monotonically increasing on this interval.
    """
    low, high = 0.0, float(next_pole)
    while low < (middle := (low + high) / 2) < high:
        low, high = (
            (middle, high) if np.sum(weights / (poles - middle)) < 0 else (low, middle)
        )
    return low


def _helmert_contrast(start_index: int, rank: int) -> Column:
    """Return the unit-norm Helmert contrast between ``rank`` consecutive categories and the next one."""
    offset = col("category_index") - start_index
    norm = math.sqrt(rank * (rank + 1))
    return (
        when(offset.between(0, rank - 1), 1 / norm)
        .when(offset == rank, -rank / norm)
        .otherwise(0.0)
    )
