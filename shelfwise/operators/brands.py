"""Brand-level aggregates of the catalog and its reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from shelfwise.functions.numbers import finite_or_null, total
from shelfwise.operators.audiences import split_shared_id_reviews
from shelfwise.operators.frames import union_all
from shelfwise.operators.joins import lookup_join
from shelfwise.operators.ratings import merge_rating_aggregates, ratings_per_product
from shelfwise.sources.workspace import ScratchTable


def build_brand_profiles(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each brand's product row count, mean price, review count, distinct reviewer count and mean rating.

    A review counts towards every brand that lists its product. Reviews are pre-aggregated per product before
    the join to brands, and reviewers of ids shared by many brands are counted by audience.
    """
    branded_products = products.where(col("brand") != "").withColumnRenamed(
        "brand", "label"
    )
    product_stats = branded_products.groupBy("label").agg(
        count("*").alias("product_rows"),
        avg(finite_or_null(col("price"))).alias("mean_price"),
    )
    product_brands = ScratchTable(
        branded_products.where(col("asin").isNotNull())
        .select("asin", "label")
        .distinct()
    )
    ratings = lookup_join(
        product_brands.rows, ratings_per_product(reviews), "asin", "inner"
    )
    return (
        union_all(
            [
                product_stats,
                ratings.withColumnRenamed("count_rating", "review_rows"),
                _count_reviewers(reviews, product_brands),
            ]
        )
        .groupBy(col("label").alias("brand"))
        .agg(
            F.max("mean_price").alias("mean_price"),
            *[
                total(name).alias(name)
                for name in ("product_rows", "review_rows", "reviewers")
            ],
            *merge_rating_aggregates(),
        )
        .select(
            "brand",
            "product_rows",
            "mean_price",
            "review_rows",
            "reviewers",
            "mean_rating",
        )
    )


def _count_reviewers(reviews: DataFrame, product_brands: ScratchTable) -> DataFrame:
    """Return partial ``reviewers`` counts that sum to each brand's distinct reviewer count."""
    direct_counts, audiences = split_shared_id_reviews(reviews, product_brands)
    distinct_reviewers = count("*").alias("reviewers")
    if not audiences:
        return direct_counts.groupBy("label").agg(distinct_reviewers)
    by_audience_label = lookup_join(
        direct_counts, audiences.members, "reviewer_id", skewed_like=reviews
    ).groupBy("audience", "label")
    audience_sizes = audiences.credits.rows.withColumnRenamed("members", "reviewers")
    # Take the max to avoid double counting: an audience's size already includes members who also reviewed a non-shared id.
    combined_counts = union_all(
        [by_audience_label.agg(distinct_reviewers), audience_sizes]
    )
    return (
        combined_counts.groupBy("audience", "label")
        .agg(F.max("reviewers").alias("reviewers"))
        .drop("audience")
    )
