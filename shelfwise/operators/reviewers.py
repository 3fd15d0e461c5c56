"""Reviewer analytics: profiles, cohorts, helpfulness votes and category mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from shelfwise.functions.numbers import (
    finite_or_null,
    zero_if_null,
    ratio_of_sums,
    total,
)
from shelfwise.functions.reviews import utc_year, vote_pair, format_vote_pair
from shelfwise.operators.audiences import split_shared_id_reviews
from shelfwise.operators.categories import get_product_categories
from shelfwise.operators.frames import union_all
from shelfwise.operators.joins import lookup_join, estimate_partition_count
from shelfwise.operators.ratings import merge_rating_aggregates, rating_aggregates
from shelfwise.sources.workspace import CountedFrame, ScratchTable

PROFILE_METRICS = (
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
)
PROFILE_COLUMNS = ("reviewer_id", *PROFILE_METRICS)


def with_votes(reviews: DataFrame) -> DataFrame:
    """Add ``helpful_votes`` and ``total_votes`` after ``helpful``.

    ``helpful`` may be a string or a vote pair already parsed by the CSV loader. It is always returned as a string.
    """
    helpful = col("helpful")
    if dict(reviews.dtypes)["helpful"] == "string":
        vote_cols = {"_votes": vote_pair(helpful)}
    else:
        vote_cols = {"_votes": helpful, "helpful": format_vote_pair(helpful)}
    columns = reviews.columns
    insert_at = reviews.columns.index("helpful") + 1
    return reviews.withColumns(vote_cols).select(
        *columns[:insert_at], "_votes.*", *columns[insert_at:]
    )


def build_reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Build a profile per reviewer: products rated, mean rating, first year, and helpful and total votes received."""
    return mergeable_profiles(reviews).select(*PROFILE_COLUMNS)


def mergeable_profiles(reviews: DataFrame) -> DataFrame:
    """Build reviewer profiles, including the partial aggregates that ``merge_profiles`` needs."""
    return (
        with_votes(reviews.where(col("reviewer_id").isNotNull()))
        .groupBy("reviewer_id")
        .agg(
            count("asin").alias("number_products_rated"),
            *rating_aggregates("avg_ratings"),
            F.min(utc_year(col("unix_review_time"))).alias("reviewing_since"),
            total("helpful_votes").alias("helpful_votes"),
            total("total_votes").alias("total_votes"),
        )
    )


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Merge profiles from disjoint sets of reviews into one profile per reviewer."""
    return profiles.groupBy("reviewer_id").agg(
        total("number_products_rated").alias("number_products_rated"),
        *merge_rating_aggregates("avg_ratings"),
        F.min("reviewing_since").alias("reviewing_since"),
        total("helpful_votes").alias("helpful_votes"),
        total("total_votes").alias("total_votes"),
    )


def aggregate_votes_by_rating(reviews: DataFrame) -> DataFrame:
    """Aggregate helpfulness votes and count invalid vote pairs per star rating."""
    helpful_votes = col("helpful_votes")
    total_votes = col("total_votes")
    return (
        with_votes(reviews)
        .groupBy(finite_or_null(col("overall")).alias("overall"))
        .agg(
            count("*").alias("review_rows"),
            count_if(total_votes.isNull()).alias("unread_rows"),
            count_if(total_votes > 0).alias("voted_rows"),
            count_if(helpful_votes > total_votes).alias("inconsistent_rows"),
            total(helpful_votes).alias("helpful_votes"),
            total(total_votes).alias("total_votes"),
            ratio_of_sums(helpful_votes, total_votes).alias("helpful_share"),
        )
    )


def build_cohorts(reviews: DataFrame) -> DataFrame:
    """Compute active reviewers, review count and mean rating per cohort year and review year.

    Reviews are first aggregated to one row per reviewer and year, so the window that finds the
    cohort year is small even for the most prolific reviewer.
    """
    return (
        reviews.withColumn("review_year", utc_year(col("unix_review_time")))
        .where(col("reviewer_id").isNotNull() & col("review_year").isNotNull())
        .groupBy("reviewer_id", "review_year")
        .agg(count("*").alias("review_rows"), *rating_aggregates())
        .withColumn(
            "reviewing_since",
            F.min("review_year").over(Window.partitionBy("reviewer_id")),
        )
        .groupBy("reviewing_since", "review_year")
        .agg(
            count("*").alias("reviewers"),
            total("review_rows").alias("review_rows"),
            *merge_rating_aggregates(),
        )
        .select(
            "reviewing_since", "review_year", "reviewers", "review_rows", "mean_rating"
        )
    )


def compute_category_mix(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each reviewer's number of top-level categories and most reviewed category.

    A review counts once under each category of its product. Ties go to the name that sorts first. Reviews of ids
    with many categories are pre-aggregated per audience, then combined with each member's other reviews.
    """
    categories = ScratchTable(
        get_product_categories(products)
        .where(col("category").isNotNull())
        .toDF("asin", "label")
    )
    regular_df, audiences = split_shared_id_reviews(reviews, categories)
    if not audiences:
        contributions_df = regular_df.withColumns(_category_mix_contribution(lit(0)))
    else:
        members = audiences.members
        audience_counts = audiences.credits
        join_key = struct("audience", "label").alias("pair")
        partitions = estimate_partition_count(reviews.sparkSession, reviews.count())
        with_audience = ScratchTable(
            lookup_join(
                regular_df,
                members,
                "reviewer_id",
                skewed_like=reviews,
                partitions=partitions,
            )
        )
        direct_df = lookup_join(
            with_audience.rows.select("*", join_key),
            audience_counts.select(join_key, "credit"),
            "pair",
            partitions=partitions,
        )
        audience_contributions_df = audience_counts.rows.withColumnRenamed(
            "credit", "direct"
        ).withColumns(_category_mix_contribution(lit(0)))
        audience_mix_df = _aggregate_category_mix(audience_contributions_df, "audience")
        member_mix_df = lookup_join(
            members.rows,
            CountedFrame(audience_mix_df, audience_counts.row_count),
            "audience",
            partitions=partitions,
        )
        contributions_df = union_all(
            [
                direct_df.withColumns(
                    _category_mix_contribution(zero_if_null("credit"))
                ),
                member_mix_df,
            ]
        )
        contributions_df = contributions_df.repartition(partitions, "reviewer_id")
    main_reviews = -col("main.order")
    return _aggregate_category_mix(contributions_df, "reviewer_id").select(
        "reviewer_id",
        col("categories").cast("int").alias("category_count"),
        col("main.label").alias("main_category"),
        main_reviews.alias("main_reviews"),
        (main_reviews / col("direct")).alias("main_share"),
    )


def _category_mix_contribution(existing_count: Column) -> dict[str, Column]:
    """Return the contribution of ``direct`` reviews to a mix that has ``existing_count`` reviews for their ``label``."""
    sort_key = struct((-col("direct") - existing_count).alias("order"), "label")
    return {"categories": (existing_count == 0).cast("bigint"), "main": sort_key}


def _aggregate_category_mix(contributions: DataFrame, key: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("categories", "direct")]
    return contributions.groupBy(key).agg(*sums, F.min("main").alias("main"))
