"""Rating features per product, computed from scratch or maintained incrementally in a stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, try_divide, when, xxhash64

from shelfwise.functions.numbers import finite_or_null, ratio_of_sums, total
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.inputs import InputError
from shelfwise.sources.local import create_local_df
from shelfwise.sources.stored import Batch, KeyedTable
from shelfwise.sources.workspace import ScratchTable

RATING_FEATURES = ("mean_rating", "count_rating")


def rating_aggregates(mean_name: str = "mean_rating") -> list[Column]:
    """Return aggregate expressions for the mean finite rating, plus the sum and count needed to merge means."""
    rating = finite_or_null(col("overall"))
    mean = try_divide(F.sum(rating), count(rating))
    return [
        mean.alias(mean_name),
        F.sum(rating).alias("rating_sum"),
        count(rating).alias("rated_rows"),
    ]


def merge_rating_aggregates(mean_name: str = "mean_rating") -> list[Column]:
    """Return aggregate expressions that merge partial ``rating_aggregates`` results into the same columns."""
    mean = ratio_of_sums("rating_sum", "rated_rows")
    return [
        mean.alias(mean_name),
        F.sum("rating_sum").alias("rating_sum"),
        total("rated_rows").alias("rated_rows"),
    ]


def ratings_per_product(reviews: DataFrame) -> DataFrame:
    """Compute the rating aggregates and ``count_rating`` (including unrated reviews) per reviewed ``asin``."""
    keyed_df = reviews.where(col("asin").isNotNull())
    return keyed_df.groupBy("asin").agg(
        count("*").alias("count_rating"), *rating_aggregates()
    )


def merge_ratings(ratings: DataFrame, *further: Column) -> DataFrame:
    """Merge ``ratings_per_product`` results from disjoint sets of reviews into one row per ``asin``."""
    return ratings.groupBy("asin").agg(
        total("count_rating").alias("count_rating"),
        *merge_rating_aggregates(),
        *further,
    )


def with_ratings(
    products: DataFrame, reviews: DataFrame, *, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add ``mean_rating`` and ``count_rating`` to every row via ``lookup_join``. Both are null without reviews."""
    ratings_df = ratings_per_product(reviews).select("asin", *RATING_FEATURES)
    return lookup_join(products, ratings_df, "asin", skewed_like=skewed_like)


class StoredRatings:
    """Rating features updated incrementally from named review batches, without rereading earlier batches."""

    SOURCE = "reviews"

    def __init__(self, spark: SparkSession, path: str):
        batch_range_aggs = F.min("first_batch").alias("first_batch"), F.max(
            "last_batch"
        ).alias("last_batch")
        self.table = KeyedTable(
            spark, path, lambda ratings: merge_ratings(ratings, *batch_range_aggs)
        )

    def merge(self, reviews: DataFrame, batch_name: str) -> None:
        """Upsert a batch of reviews under a unique name, such as its date.

        Replaying a batch is a no-op. Reusing a name for different reviews raises ``InputError``.
        """
        digest_expr = bit_xor(
            xxhash64("asin", "count_rating", "rated_rows", F.round("rating_sum", 3))
        )
        changes = ScratchTable(ratings_per_product(reviews), digest=digest_expr)
        digest = changes.metrics["digest"]
        table_exists = self.table.exists()
        existing_batch = (
            table_exists
            and self.table.read("batches").where(col("name") == batch_name).first()
        )
        try:
            if not existing_batch:
                batch_id = self.table.last_batch(self.SOURCE) + 1 if table_exists else 0
                batch_cols = dict.fromkeys(
                    ("first_batch", "last_batch"), lit(batch_id).cast("bigint")
                )
                batch_log_df = create_local_df(
                    self.table.spark,
                    [{"name": batch_name, "digest": digest}],
                    "name string, digest bigint",
                )
                self.table.upsert(
                    changes.rows.withColumns(batch_cols),
                    Batch(self.SOURCE, batch_id),
                    batches=batch_log_df,
                )
            elif existing_batch.digest != digest:
                raise InputError(
                    f"Other reviews were merged as {batch_name!r}. Merge only new reviews, under a new name."
                )
        finally:
            changes.discard()

    def read(self) -> DataFrame:
        """Return the features, with ``merge_action`` showing how the latest batch affected each product."""
        last_batch_id = self.table.last_batch(self.SOURCE)
        action = (
            when(col("first_batch") == last_batch_id, "inserted")
            .when(col("last_batch") == last_batch_id, "updated")
            .otherwise("unchanged")
        )
        return self.table.read().select(
            "asin", *RATING_FEATURES, action.alias("merge_action")
        )
