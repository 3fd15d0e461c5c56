"""Tests for the physical plans that jobs use on large inputs: scans, shuffles and broadcasts."""

import re

import pytest

from shelfwise.cli import discover_jobs
from shelfwise.operators.reviewers import build_reviewer_profiles
from shelfwise.sources.csv_records import read_review_records

pytestmark = pytest.mark.usefixtures("without_broadcast")


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def scanned_columns(plan):
    return sorted(
        " ".join(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    )


@pytest.mark.parametrize(
    ("job", "shuffles", "scans"),
    [
        ("flatten_catalog", 0, ["asin categories sales_rank"]),
        ("related_edges", 0, ["asin related"]),
        ("title_tokens", 0, ["asin title"]),
        ("holdout_split", 0, ["example_id"]),
        ("reviewer_profile", 1, ["reviewer_id asin overall helpful unix_review_time"]),
        ("helpful_votes_by_rating", 1, ["overall helpful"]),
        ("super_category_counts", 1, ["categories"]),
        ("super_category_counts_text", 1, ["csv_text"]),
        ("category_quantiles_approx", 2, ["price categories sales_rank"]),
        ("frequent_ids_approx", 2, ["reviewer_id asin"]),
        ("unreviewed_products", 2, ["asin", "asin"]),
        ("product_ratings", 3, ["asin", "asin overall"]),
        ("rating_price_corr", 4, ["asin overall", "asin price"]),
        ("also_viewed_features", 4, ["asin price", "asin related"]),
    ],
)
def test_jobs_prune_columns_limit_shuffles_and_avoid_python_udfs(
    spark, sample_dir, explain, job, shuffles, scans
):
    plan = explain(discover_jobs()[job](spark, sample_dir))
    assert scanned_columns(plan) == scans
    assert operators(plan).count("Exchange") <= shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, sample_dir, explain
):
    assert "row_number(), 10, Partial" in explain(
        discover_jobs()["top_products_per_category"](spark, sample_dir)
    )


def test_filter_on_parsed_field_does_not_reparse_csv_record(spark, sample_dir, explain):
    plan = explain(
        build_reviewer_profiles(read_review_records(spark, sample_dir).typed())
    )
    assert plan.count("regexp_extract_all") == 1


def test_array_features_use_hash_aggregation(spark, sample_dir, explain):
    assert "SortAggregate" not in explain(
        discover_jobs()["also_viewed_features"](spark, sample_dir)
    )


def test_parent_columns_are_shuffled_once_without_exploded_elements(
    spark, sample_dir, explain
):
    plan = explain(discover_jobs()["relation_features"](spark, sample_dir))
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    parent_inputs = [
        columns
        for columns in shuffle_inputs
        if re.search("relation#|list_length#", columns)
    ]
    assert len(parent_inputs) == 1 and "_entry#" not in parent_inputs[0]


@pytest.mark.parametrize(
    "job", ["category_quantiles_approx", "reviewer_quartiles_approx"]
)
def test_sketch_jobs_do_not_coalesce_partitions(spark, sample_dir, explain, job):
    assert "Coalesce" not in operators(explain(discover_jobs()[job](spark, sample_dir)))
