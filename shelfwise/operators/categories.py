"""Category-level aggregations of products and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
)

from shelfwise.functions.catalog import (
    best_sales_category,
    best_sales_rank,
    category_path_prefixes,
    top_category,
)
from shelfwise.functions.numbers import finite_or_null, total
from shelfwise.functions.reviews import utc_year
from shelfwise.functions.text import title_or_unknown
from shelfwise.operators.ratings import (
    merge_rating_aggregates,
    rating_aggregates,
    ratings_per_product,
)
from shelfwise.operators.sketches import distinct_sketch


def with_flat_columns(products: DataFrame) -> DataFrame:
    """Add ``category``, ``best_sales_category`` and ``best_sales_rank`` from the nested columns."""
    return products.withColumns(
        {
            "category": top_category(),
            "best_sales_category": best_sales_category(),
            "best_sales_rank": best_sales_rank(),
        }
    )


def preprocess_products(products: DataFrame) -> DataFrame:
    """Flatten products for the embedding and encoding jobs, filling missing titles and dropping null categories."""
    flat_df = products.select(
        "asin",
        title_or_unknown(col("title")).alias("title"),
        top_category().alias("category"),
    )
    return flat_df.where(col("category").isNotNull())


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return distinct pairs of non-null ``asin`` and nullable top-level ``category``."""
    return (
        products.where(col("asin").isNotNull())
        .select("asin", top_category().alias("category"))
        .distinct()
    )


def top_category_counts(products: DataFrame) -> DataFrame:
    """Count rows per top-level category, excluding rows where ``categories`` is null."""
    categorized = products.where(col("categories").isNotNull())
    return categorized.groupBy(top_category().alias("category")).agg(
        count("*").alias("product_count")
    )


def category_tree_counts(products: DataFrame) -> DataFrame:
    """Compute the row count and mean price under each category tree node, across all category paths."""
    return (
        products.select(explode(category_path_prefixes()).alias("path"), "price")
        .groupBy("path")
        .agg(
            array_size("path").alias("depth"),
            count("*").alias("product_count"),
            avg(finite_or_null(col("price"))).alias("mean_price"),
        )
    )


def most_reviewed_per_category(
    products: DataFrame, reviews: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most reviewed products per top-level category, breaking ties by ascending ``asin``.

    Spark applies the limit within each input partition first, so a large category shuffles only
    ``top_n`` rows per partition to the task that ranks it.
    """
    rank_window = Window.partitionBy("category").orderBy(desc("count_rating"), "asin")
    return (
        get_product_categories(products)
        .where(col("category").isNotNull())
        .join(ratings_per_product(reviews), "asin")
        .select(
            "category",
            row_number().over(rank_window).alias("place"),
            "asin",
            "count_rating",
            "mean_rating",
        )
        .where(col("place") <= top_n)
    )


def ratings_per_category_year(reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate review counts and ratings per category and UTC year.

    ``categories`` is the output of ``get_product_categories``.
    """
    with_year = reviews.select(
        "asin", "overall", utc_year(col("unix_review_time")).alias("review_year")
    )
    per_product = with_year.groupBy("asin", "review_year").agg(
        count("*").alias("review_rows"), *rating_aggregates()
    )
    return merge_category_years(per_product.join(categories, "asin"))


def merge_category_years(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates of disjoint sets of reviews into one row per category and year."""
    grouped = totals.groupBy("category", "review_year")
    return grouped.agg(
        total("review_rows").alias("review_rows"), *merge_rating_aggregates()
    )


def estimate_reach_per_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct reviewers and reviewed products per top-level category.

    HyperLogLog sketches of reviewers are built per product and merged per category. This avoids
    joining individual reviews, regardless of how many categories a product is listed under.
    """
    per_product = (
        reviews.where(col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            count("*").alias("review_rows"),
            distinct_sketch("reviewer_id").alias("reviewers"),
        )
    )
    return (
        per_product.join(get_product_categories(products), "asin")
        .groupBy("category")
        .agg(
            total("review_rows").alias("review_rows"),
            hll_sketch_estimate(hll_union_agg("reviewers")).alias("reviewers_estimate"),
            count("*").alias("products_estimate"),
        )
    )
