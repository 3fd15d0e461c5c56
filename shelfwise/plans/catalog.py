"""Jobs that profile the catalog's prices, categories and brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfwise.functions.catalog import top_category_from_text
from shelfwise.functions.csv_cells import is_missing
from shelfwise.operators import categories
from shelfwise.operators.brands import build_brand_profiles
from shelfwise.operators.categories import with_flat_columns
from shelfwise.operators.correlation import rating_price_correlation
from shelfwise.operators.distributions import describe
from shelfwise.operators.sketches import approximate_quantiles
from shelfwise.sources.csv_records import read_product_records
from shelfwise.sources.inputs import PRODUCTS, REVIEWS

PRICE_COLUMNS = {
    "rows": "product_count",
    "count": "priced_rows",
    "mean": "mean_price",
    "std": "std_price",
    "min": "min_price",
    "max": "max_price",
}


def price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean, standard deviation, median, minimum and maximum of the finite prices."""
    stats = describe(PRODUCTS.read(spark, data_dir), ["price"]).withColumnsRenamed(
        PRICE_COLUMNS
    )
    median = col("p50").alias("median_price")
    return stats.select(
        "priced_rows", "mean_price", "std_price", median, "min_price", "max_price"
    )


def price_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics, including exact quartiles, per top-level category."""
    stats = describe(
        with_flat_columns(PRODUCTS.read(spark, data_dir)), ["price"], ["category"]
    )
    return stats.withColumnsRenamed(PRICE_COLUMNS).drop("metric", "lower_median")


def category_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price and sales-rank quantiles per top-level category in a single pass."""
    products = with_flat_columns(PRODUCTS.read(spark, data_dir))
    estimates = approximate_quantiles(
        products, ["price", "best_sales_rank"], (5, 25, 50, 75, 95), ["category"]
    )
    return estimates.where(col("value_count") > 0)


def rating_price_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between review rating and product price."""
    correlation = rating_price_correlation(
        REVIEWS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )
    return correlation.select("pairs", "correlation")


def rating_price_corr_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating, mean price and rating-price correlation per top-level category."""
    products = with_flat_columns(PRODUCTS.read(spark, data_dir))
    return rating_price_correlation(
        REVIEWS.read(spark, data_dir), products, ["category"]
    )


def super_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each top-level category."""
    return categories.top_category_counts(PRODUCTS.read(spark, data_dir))


def super_category_counts_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw catalog products per top-level category, using the string parsing rule from legacy audits."""
    return (
        read_product_records(spark, data_dir)
        .cells()
        .where(~is_missing(col("categories")))
        .groupBy(top_category_from_text(col("categories")).alias("category"))
        .agg(count("*").alias("product_count"))
    )


def category_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products at every level of the category tree, using all paths of each product."""
    return categories.category_tree_counts(PRODUCTS.read(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most reviewed products in each top-level category, with their mean ratings."""
    return categories.most_reviewed_per_category(
        PRODUCTS.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers and reviewed products per top-level category."""
    return categories.estimate_reach_per_category(
        REVIEWS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )


def brand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's product count, mean price, rating count and mean rating."""
    return build_brand_profiles(
        PRODUCTS.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )
