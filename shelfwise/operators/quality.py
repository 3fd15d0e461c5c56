"""Data quality checks: missing values, duplicate keys and referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    isnan,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from shelfwise.functions.catalog import all_related_ids, top_category
from shelfwise.functions.numbers import finite_or_null, zero_if_null, total
from shelfwise.functions.text import null_if_empty
from shelfwise.operators.frames import aggregate_to_rows, union_all
from shelfwise.operators.joins import (
    ROW_ID,
    anti_join_aggregated,
    distinct_ids,
    lookup_join,
    split_hot_keys,
    with_row_id,
)
from shelfwise.operators.related import explode_related

REVIEW_KEY_COLUMNS = ("reviewer_id", "asin")
REVIEW_CONTENT_COLUMNS = ("rating", "helpful", "unix_review_time")


def missing_flags(df: DataFrame) -> dict[str, Column]:
    """Return a null-or-NaN flag for each column. Empty strings, arrays and maps do not count as missing."""
    return {
        name: (
            col(name).isNull() | isnan(name)
            if dtype in ("float", "double")
            else col(name).isNull()
        )
        for name, dtype in df.dtypes
    }


def missing_value_counts(df: DataFrame) -> DataFrame:
    """Compute the count and percentage of missing values per column in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(is_missing).alias("missing_rows"),
        )
        for name, is_missing in missing_flags(df).items()
    ]
    counts_df = aggregate_to_rows(df, column_stats)
    return counts_df.withColumn(
        "missing_percent", try_divide(100.0 * col("missing_rows"), col("total_rows"))
    )


def find_unreviewed_ids(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the catalog ids that have no reviews, with their row counts."""
    return anti_join_aggregated(
        _count_rows_by_id(products, "product_rows"), distinct_ids(reviews), "asin"
    )


def find_orphan_review_ids(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the reviewed ids missing from the catalog, with their review and reviewer counts."""
    keyed_df = reviews.where(col("asin").isNotNull()).select("asin", "reviewer_id")
    return (
        lookup_join(keyed_df, distinct_ids(products), "asin", "left_anti")
        .groupBy("asin")
        .agg(
            count("*").alias("review_rows"),
            count_distinct("reviewer_id").alias("reviewers"),
        )
    )


def find_dangling_ids(products: DataFrame) -> DataFrame:
    """Return the related ids missing from the catalog, with their reference counts and relations.

    ``has_digit`` flags the ids that a text search for digits would also have found.
    """
    references_df = explode_related(products, []).where(col("related_id").isNotNull())
    reference_counts_df = references_df.groupBy("related_id", "relation").count()
    return (
        anti_join_aggregated(
            reference_counts_df, distinct_ids(products).toDF("related_id"), "related_id"
        )
        .groupBy("related_id")
        .agg(
            total("count").alias("mentions"),
            sort_array(collect_list("relation")).alias("relations"),
            col("related_id").rlike("[0-9]").alias("has_digit"),
        )
    )


def find_duplicate_ids(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return duplicate catalog ids, with counts of distinct titles and prices and of reviews a join would fan out."""
    duplicate_ids_df = (
        _count_rows_by_id(products, "product_rows")
        .where(col("product_rows") > 1)
        .select("asin")
    )
    # Filter to duplicate ids first to keep the titles of all other products out of the distinct counts.
    duplicate_stats_df = (
        lookup_join(
            products.select("asin", "title", "price"),
            duplicate_ids_df,
            "asin",
            "left_semi",
        )
        .groupBy("asin")
        .agg(
            count("*").alias("product_rows"),
            count_distinct("title").alias("distinct_titles"),
            count_distinct(finite_or_null(col("price"))).alias("distinct_prices"),
        )
    )
    joined_df = duplicate_stats_df.join(
        _count_rows_by_id(reviews, "review_rows"), "asin", "left"
    )
    return joined_df.withColumn("review_rows", zero_if_null("review_rows"))


def find_duplicate_review_pairs(reviews: DataFrame) -> DataFrame:
    """Return reviewer-product pairs with multiple reviews. ``distinct_reviews`` is 1 for exact duplicates."""
    keyed_df = reviews.where(col("reviewer_id").isNotNull() & col("asin").isNotNull())
    # Adding zero normalizes -0.0 to 0.0, which grouping does implicitly but sorting does not.
    normalized_df = keyed_df.withColumn(
        "rating", finite_or_null(col("overall")) + 0
    ).select(*REVIEW_KEY_COLUMNS, *REVIEW_CONTENT_COLUMNS)
    regular_df, hot_df = split_hot_keys(normalized_df, *REVIEW_KEY_COLUMNS)
    return _count_duplicates_by_sorting(regular_df).unionByName(
        _count_duplicates_by_grouping(hot_df)
    )


def _count_duplicates_by_sorting(reviews: DataFrame) -> DataFrame:
    """Count duplicates in one shuffle, with each pair in a single task. The last dense rank is the distinct count."""
    window = Window.partitionBy(*REVIEW_KEY_COLUMNS).orderBy(*REVIEW_CONTENT_COLUMNS)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicates_df = reviews.withColumn(
        "review_rows", count("*").over(unbounded_window)
    ).where(col("review_rows") > 1)
    ranked_df = duplicates_df.select(
        *REVIEW_KEY_COLUMNS,
        "review_rows",
        dense_rank().over(window).cast("bigint").alias("distinct_reviews"),
        F.min("rating").over(unbounded_window).alias("min_rating"),
        F.max("rating").over(unbounded_window).alias("max_rating"),
        row_number().over(window).alias("place"),
    )
    return ranked_df.where(col("place") == col("review_rows")).drop("place")


def _count_duplicates_by_grouping(reviews: DataFrame) -> DataFrame:
    """Count duplicates in two shuffles, distributing a hot pair of any size across all tasks."""
    return (
        reviews.groupBy(*REVIEW_KEY_COLUMNS, *REVIEW_CONTENT_COLUMNS)
        .count()
        .groupBy(*REVIEW_KEY_COLUMNS)
        .agg(
            total("count").alias("review_rows"),
            count("*").alias("distinct_reviews"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(col("review_rows") > 1)
    )


def count_gaps_by_category(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count rows per top-level category that lack a title, brand, price or review, or reference a dangling id."""
    categorized_df = products.withColumn("category", top_category())
    flags_df = categorized_df.select(
        "asin",
        "category",
        null_if_empty(col("title")).isNull().alias("missing_title"),
        null_if_empty(col("brand")).isNull().alias("missing_brand"),
        finite_or_null(col("price")).isNull().alias("missing_price"),
    )
    missing_counts_df = (
        lookup_join(
            flags_df, distinct_ids(reviews).withColumn("reviewed", lit(True)), "asin"
        )
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            *[
                count_if(name).alias(name)
                for name in ("missing_title", "missing_brand", "missing_price")
            ],
            count_if(col("asin").isNotNull() & col("reviewed").isNull()).alias(
                "unreviewed"
            ),
        )
    )
    references_df = (
        with_row_id(categorized_df.select("category", all_related_ids().alias("ids")))
        .select(ROW_ID, "category", explode("ids").alias("asin"))
        .where(col("asin").isNotNull())
    )
    dangling_counts_df = (
        lookup_join(references_df, distinct_ids(products), "asin", "left_anti")
        .groupBy("category")
        .agg(count_distinct(ROW_ID).alias("with_dangling"))
    )
    counts_df = union_all([missing_counts_df, dangling_counts_df])
    return counts_df.groupBy("category").agg(
        *[total(name).alias(name) for name in counts_df.columns if name != "category"]
    )


def _count_rows_by_id(df: DataFrame, count_name: str) -> DataFrame:
    return (
        df.where(col("asin").isNotNull())
        .groupBy("asin")
        .agg(count("*").alias(count_name))
    )
