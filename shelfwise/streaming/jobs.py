"""Streaming jobs. Each processes the files that have arrived since its last run on ``output_dir``.

If ``every`` is set to a trigger interval such as ``'1 minute'``, the job polls for new files until its
query is stopped. ``sql/<job>.sql`` defines the final result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from shelfwise.operators.audit import (
    merge_review_totals,
    compute_review_metrics,
    compute_review_totals,
)
from shelfwise.operators.categories import (
    merge_category_years,
    get_product_categories,
    ratings_per_category_year,
)
from shelfwise.operators.correlation import price_moments
from shelfwise.operators.examples import FEATURE_COUNT, filter_valid_examples
from shelfwise.operators.joins import distinct_ids, kept_for_joins
from shelfwise.operators.ratings import (
    RATING_FEATURES,
    merge_ratings,
    ratings_per_product,
)
from shelfwise.operators.reviewers import (
    PROFILE_COLUMNS,
    merge_profiles,
    mergeable_profiles,
    with_votes,
)
from shelfwise.operators.trees import RatingTree
from shelfwise.sources.csv_records import (
    QUARANTINE,
    REVIEW_PARSERS,
    SKIPPED,
    CsvRecords,
)
from shelfwise.sources.inputs import (
    PRODUCTS,
    RATING_TEST,
    RATING_TRAIN,
    REVIEW_RECORDS,
    REVIEWS,
)
from shelfwise.sources.outputs import OutputFolder
from shelfwise.sources.stored import PART, ROWS
from shelfwise.streaming.sinks import append_rows, upsert_totals


def stream_review_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest raw review records as they arrive, and return per-file record counts by outcome.

    A single pass appends the parsed reviews to ``part=rows`` and the malformed records, with their raw text,
    to ``part=quarantine``.
    """
    routed = with_votes(
        CsvRecords(REVIEW_RECORDS.stream(spark, data_dir), REVIEW_PARSERS).routed()
    )
    ingested = append_rows(
        routed,
        OutputFolder.resumable(spark, output_dir).path("ingested_reviews"),
        [PART],
        every,
    )
    return ingested.groupBy("file_name").agg(
        count_if(col(PART) == SKIPPED).alias("skipped_records"),
        count_if(col(PART) == QUARANTINE).alias("malformed_records"),
        count_if(col(PART) == ROWS).alias("loaded_records"),
        count_if("damaged").alias("damaged_records"),
    )


def stream_reviewer_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each reviewer's profile."""
    path = OutputFolder.resumable(spark, output_dir).path("current_reviewer_profiles")
    profiles = upsert_totals(
        REVIEWS.stream(spark, data_dir),
        path,
        mergeable_profiles,
        merge_profiles,
        every=every,
    )
    return profiles.select(*PROFILE_COLUMNS)


def stream_product_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the mean rating and rating count for each catalog product.

    Ratings for IDs missing from the catalog are also stored, so a product added later has its full history.
    """
    path = OutputFolder.resumable(spark, output_dir).path("current_product_ratings")
    ratings = upsert_totals(
        REVIEWS.stream(spark, data_dir),
        path,
        ratings_per_product,
        merge_ratings,
        every=every,
    )
    return (
        distinct_ids(PRODUCTS.read(spark, data_dir))
        .join(ratings, "asin", "left")
        .select("asin", *RATING_FEATURES)
    )


def stream_category_year_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update review counts and mean ratings by top-level category and year."""
    with kept_for_joins(
        get_product_categories(PRODUCTS.read(spark, data_dir)), "asin"
    ) as categories:
        totals = upsert_totals(
            REVIEWS.stream(spark, data_dir),
            OutputFolder.resumable(spark, output_dir).path(
                "current_category_year_ratings"
            ),
            lambda reviews: ratings_per_category_year(reviews, categories),
            merge_category_years,
            every=every,
        )
    return totals.select("category", "review_year", "review_rows", "mean_rating")


def stream_review_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update a report of missing values, reviews of unknown products and rating-price correlation."""
    output = OutputFolder.resumable(spark, output_dir)
    with kept_for_joins(
        price_moments(PRODUCTS.read(spark, data_dir)), "asin"
    ) as prices:
        totals = upsert_totals(
            REVIEWS.stream(spark, data_dir),
            output.path("current_review_audit"),
            lambda reviews: compute_review_totals(reviews, prices),
            merge_review_totals,
            after_batch=lambda totals_df: output.save_report(
                "stream_review_audit", compute_review_metrics(totals_df)
            ),
            every=every,
        )
    return compute_review_metrics(totals)


def stream_tree_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Score test examples as they arrive. The first run fits and saves the tree that all runs use."""
    output = OutputFolder.resumable(spark, output_dir)
    stored_model = output.model("scoring_tree")
    if not stored_model.exists():
        tree = RatingTree.fit(
            filter_valid_examples(RATING_TRAIN.read(spark, data_dir), feature_count)
        )
        with stored_model.replace() as model_dir:
            tree.save(spark, model_dir)
    scored = RatingTree.load(spark, stored_model.folder()).score(
        RATING_TEST.stream(spark, data_dir)
    )
    return append_rows(
        scored.select("example_id", "scored", "prediction"),
        output.path("scored_examples"),
        every=every,
    )
