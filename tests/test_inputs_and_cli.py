"""Tests for input schema compatibility and the command-line interface."""

import json

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from shelfwise import cli
from shelfwise.operators.examples import filter_valid_examples
from shelfwise.plans.features import prepare_processed_products
from shelfwise.plans.loading import load_product_csv, load_review_csv
from shelfwise.plans.reviewers import reviewer_profile_summary
from shelfwise.plans.titles import title_tokens
from shelfwise.sources.inputs import RATING_TRAIN, REVIEWS
from tests.support import assert_matches_sql


def test_conform_accepts_column_aliases_and_narrower_types(spark):
    columns = ["summary", "asin", "reviewerID", "overall", "helpful", "unixReviewTime"]
    reviews = REVIEWS.conform(
        spark.sql("SELECT 'x', 'P1', 'U1', 5, '', 7").toDF(*columns)
    )
    assert (reviews.dtypes, reviews.collect()) == (
        list(REVIEWS.columns.items()),
        [("U1", "P1", 5.0, "", 7)],
    )


def test_conform_accepts_spark_ml_feature_vectors(spark):
    features = array_to_vector(array(lit(1.0), lit(2.0)))
    input_df = (
        spark.range(1).select("id", features, lit(3.0)).toDF(*RATING_TRAIN.columns)
    )
    assert RATING_TRAIN.conform(input_df).collect() == [(0, [1.0, 2.0], 3.0)]


def test_report_run_does_not_require_unused_columns(spark, awkward_dir, tmp_path):
    def copy_table(table, transform):
        transform(spark.read.parquet(f"{awkward_dir}/{table}.parquet")).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )

    def truncate_features(examples):
        vector = array_to_vector(F.slice("features", 1, 3))
        return filter_valid_examples(examples).select(
            vector.alias("features"), "overall"
        )

    copy_table("reviews", lambda df: df.select("asin", col("overall").cast("float")))
    copy_table(
        "products",
        lambda df: df.drop("brand").withColumnRenamed("sales_rank", "salesRank"),
    )
    copy_table("products_processed", lambda df: df)
    copy_table("rating_train", truncate_features)
    copy_table("rating_test", truncate_features)
    path_args = [
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["run_report_tasks", *path_args, "--features", "3"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), "run_report_tasks", awkward_dir
    )


def test_csv_load_outputs_are_valid_job_inputs(spark, awkward_dir, tmp_path):
    load_review_csv(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        reviewer_profile_summary(spark, tmp_path),
        "reviewer_profile_report",
        awkward_dir,
    )
    load_product_csv(spark, awkward_dir, tmp_path)
    processed = prepare_processed_products(spark, tmp_path, tmp_path)
    assert title_tokens(spark, tmp_path).count() == processed.count() > 0


def test_cli_writes_report_and_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "flatten_catalog_report",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--result",
            f"{tmp_path}/r",
        ]
    )
    report = json.loads((tmp_path / "flatten_catalog_report.json").read_text())
    assert spark.read.parquet(f"{tmp_path}/r").first().asDict() == report


def test_cli_exits_with_error_on_missing_input(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["price_stats", "--input", str(tmp_path)])
    assert "products: no Parquet table" in capsys.readouterr().err


def test_cli_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())
