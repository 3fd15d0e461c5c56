"""Jobs that profile and analyze reviewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shelfwise.functions.numbers import round_half_even
from shelfwise.operators import reviewers
from shelfwise.operators.distributions import describe
from shelfwise.operators.reviewers import PROFILE_METRICS, build_reviewer_profiles
from shelfwise.operators.sketches import approximate_quantiles
from shelfwise.sources.csv_records import read_review_records
from shelfwise.sources.inputs import PRODUCTS, REVIEWS
from shelfwise.sources.outputs import OutputFolder
from shelfwise.sources.workspace import scratch_scope

# Maps profile summary columns to their field names in the saved report.
SUMMARY_FIELDS = {
    "count": "count",
    "mean": "mean",
    "std": "std",
    "min": "min",
    "p25": "25%",
    "p50": "50%",
    "p75": "75%",
    "max": "max",
}


def reviewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every reviewer: products rated, mean rating, first review year, and votes received."""
    return build_reviewer_profiles(REVIEWS.read(spark, data_dir))


@scratch_scope()
def reviewer_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build reviewer profiles from the raw CSV and save their exact summary statistics.

    The saved report is rounded to two decimal places. The returned values keep full precision.
    """
    summary = describe(
        build_reviewer_profiles(read_review_records(spark, data_dir).typed()),
        PROFILE_METRICS,
    )
    rounded_stats = struct(
        *[
            round_half_even(col(name)).alias(field)
            for name, field in SUMMARY_FIELDS.items()
        ]
    )
    report = OutputFolder.of(spark, data_dir, output_dir).save_report(
        "reviewer_profile_report",
        summary.select("metric", *SUMMARY_FIELDS, rounded_stats.alias("saved")),
        _build_summary_report,
    )
    return report.drop("saved")


def reviewer_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the reviewer profiles from the typed reviews."""
    return describe(reviewer_profile(spark, data_dir), PROFILE_METRICS).select(
        "metric", *SUMMARY_FIELDS
    )


def reviewer_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the profile columns in a single pass."""
    return approximate_quantiles(
        reviewer_profile(spark, data_dir), PROFILE_METRICS, percents=(25, 50, 75)
    )


def helpful_votes_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate helpfulness votes by star rating."""
    return reviewers.aggregate_votes_by_rating(REVIEWS.read(spark, data_dir))


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and ratings for reviewer cohorts, grouped by first review year."""
    return reviewers.build_cohorts(REVIEWS.read(spark, data_dir))


def reviewer_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each reviewer's distinct top-level categories and find their most reviewed category."""
    return reviewers.compute_category_mix(
        REVIEWS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )


def _build_summary_report(rows: list[dict]) -> dict:
    stats_by_metric = {row["metric"]: row["saved"] for row in rows}
    return {metric: stats_by_metric[metric] for metric in PROFILE_METRICS}
