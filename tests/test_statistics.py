"""Tests for exact quantiles, pooled correlations and sketches, using NumPy as the reference."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfwise.equivalents import get_equivalent_queries
from shelfwise.functions.numbers import round_half_even
from shelfwise.operators import distributions
from shelfwise.operators.correlation import rating_price_correlation
from shelfwise.operators.distributions import describe
from shelfwise.operators.sketches import find_frequent_values
from shelfwise.plans.catalog import category_quantiles_approx, distinct_counts_approx
from shelfwise.plans.quality import frequent_ids_approx
from shelfwise.plans.reviewers import reviewer_quartiles_approx
from shelfwise.sources.local import create_local_df
from tests.support import assert_same_rows, run_sql, read_table_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_summary(key, values):
    finite = np.sort(
        [value for value in values if value is not None and math.isfinite(value)]
    )
    if not len(finite):
        return (key, "x", len(values), 0, *[None] * 8)
    std = finite.std(ddof=1) if len(finite) > 1 else None
    quantiles = np.quantile(finite, [0, 0.25, 0.5, 0.75, 1])
    return (
        key,
        "x",
        len(values),
        len(finite),
        finite.mean(),
        std,
        *quantiles,
        finite[(len(finite) - 1) // 2],
    )


@pytest.mark.parametrize("range_rows", [distributions.RANGE_ROWS, 40])
def test_describe_is_exact_and_bounds_rows_per_group(spark, monkeypatch, range_rows):
    rng = np.random.default_rng(1)
    groups = {
        "skewed": [*rng.lognormal(0, 3, 4000), None, math.nan, math.inf],
        None: [*(1e6 + rng.normal(0, 1, 1501))],
        "one hot value": [*rng.normal(0, 1, 1000), *[0.25] * 2000],
        "even": [1.0, 2.0, 3.0, 4.0],
        "single": [-5.0],
        "nothing": [None, math.nan],
    }
    rows = [
        {"key": key, "x": value} for key, values in groups.items() for value in values
    ]
    captured_dfs = []
    original = distributions._statistics
    monkeypatch.setattr(
        distributions,
        "_statistics",
        lambda df, keys: captured_dfs.append(df) or original(df, keys),
    )

    result = describe(
        create_local_df(spark, rows, "key string, x double"),
        ["x"],
        ["key"],
        range_rows=range_rows,
    )

    assert_same_rows(
        result.collect(),
        [reference_summary(key, values) for key, values in groups.items()],
    )
    max_group_rows = (
        captured_dfs[0].groupBy("key").count().agg(F.max("count")).first()[0]
    )
    assert max_group_rows <= distributions.RANGES_PER_TASK * range_rows


def test_rounding_matches_numpy(spark):
    values = [0.125, 0.135, 1.015, 2.675, -0.005, 19.999, 1e-9]
    df = create_local_df(spark, [{"x": value} for value in values], "x double")
    assert [row[0] for row in df.select(round_half_even(col("x"))).collect()] == list(
        np.round(values, 2)
    )


def correlate(spark, ratings, prices):
    reviews = create_local_df(
        spark,
        [{"asin": a, "overall": x} for a, x in ratings],
        "asin bigint, overall double",
    )
    products = create_local_df(
        spark, [{"asin": a, "price": x} for a, x in prices], "asin bigint, price double"
    )
    return rating_price_correlation(reviews, products).first()


@pytest.mark.parametrize(("scale", "shift"), [(1, 0), (1e-9, 0), (1, 1e9)])
def test_correlation_is_invariant_to_price_scale_and_offset(spark, scale, shift):
    rng = np.random.default_rng(2)
    prices = [
        (int(asin), float(asin + rng.integers(20)))
        for asin in rng.integers(30, size=60)
    ]
    ratings = [
        (int(asin), float(asin // 10 + rng.integers(3)))
        for asin in rng.integers(35, size=500)
    ]
    pairs = [(rating, price) for a, rating in ratings for b, price in prices if a == b]
    result = correlate(
        spark, ratings, [(asin, price * scale + shift) for asin, price in prices]
    )
    assert result.pairs == len(pairs)
    assert result.correlation == pytest.approx(
        np.corrcoef(np.transpose(pairs))[0, 1], abs=1e-7
    )


def test_correlation_with_constant_is_null_despite_floating_point_error(spark):
    ratings = [(i % 7, float(i % 5)) for i in range(100)]
    assert (
        correlate(spark, ratings, [(asin % 7, 0.1) for asin in range(23)]).correlation
        is None
    )


def test_correlation_avoids_join_explosion_when_both_sides_have_hot_keys(spark):
    def make_hot_key_df(name):
        return spark.range(2_000_000).select(
            (col("id") % 2).alias("asin"), (col("id") % 2 * 3.0).alias(name)
        )

    result = rating_price_correlation(
        make_hot_key_df("overall"), make_hot_key_df("price")
    ).first()
    assert (result.pairs, result.correlation) == (2 * 10**12, pytest.approx(1.0))


def assert_near_rank(row, values):
    values = np.array(values, dtype=float)
    quantile = row.percent / 100
    assert row.value_count == len(values)
    if not len(values):
        assert row.estimate is None
        return
    assert (values < row.estimate - 1e-9).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= row.estimate + 1e-9).sum() >= (quantile - 0.001) * len(values) - 1


def test_reviewer_quartiles_are_within_rank_error(spark, data_dir):
    columns, profiles = run_sql(data_dir, get_equivalent_queries()["reviewer_profile"])
    names = [name for name, _ in columns]
    rows = reviewer_quartiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (name, p) for name in names[1:] for p in (25, 50, 75)
    )
    for row in rows:
        values = [profile[names.index(row.metric)] for profile in profiles]
        assert_near_rank(row, [value for value in values if value is not None])


def test_category_quantiles_are_within_rank_error(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        """SELECT nullif(categories[1][1], ''), metric, list(number)
           FROM products, (VALUES ('price', price), ('best_sales_rank', map_values(sales_rank)[1])) _ (metric, number)
           WHERE isfinite(number) GROUP BY ALL""",
    )
    values_by_group = {
        (category, metric): values for category, metric, values in groups
    }
    rows = category_quantiles_approx(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == dict.fromkeys(values_by_group, 5)
    for row in rows:
        assert_near_rank(row, values_by_group[row.category, row.metric])


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    _, exact_counts = run_sql(
        data_dir,
        """SELECT category, count(*), count(DISTINCT reviewer_id), count(DISTINCT asin)
           FROM reviews JOIN (SELECT DISTINCT asin, nullif(categories[1][1], '') AS category FROM products)
           USING (asin) GROUP BY ALL""",
    )
    assert {
        row[0]: row[1:] for row in distinct_counts_approx(spark, data_dir).collect()
    } == {
        category: (
            row_count,
            pytest.approx(reviewer_count, rel=0.03),
            pytest.approx(product_count, rel=0.03),
        )
        for category, row_count, reviewer_count, product_count in exact_counts
    }


def test_frequent_ids_are_within_error_bounds(spark, data_dir):
    estimates = frequent_ids_approx(spark, data_dir).collect()
    reviews = read_table_rows(data_dir, "reviews")
    for column in ("asin", "reviewer_id"):
        counts = Counter(
            review[column] for review in reviews if review[column] is not None
        )
        rows_by_id, total = {
            row.id_value: row for row in estimates if row.id_column == column
        }, counts.total()
        assert {
            value for value, count in counts.items() if count >= 0.004 * total
        } <= set(rows_by_id)
        for value, row in rows_by_id.items():
            assert row.total_rows == total and counts[value] >= 0.003 * total
            assert abs(row.estimated_rows - counts[value]) <= 0.001 * total


def test_frequent_values_are_detected_in_high_cardinality_column(spark):
    value = (
        when(col("id") < 4000, "early")
        .when(col("id") % 250 == 0, "even")
        .otherwise(F.hex("id"))
    )
    df = spark.range(0, 1_000_000, 1, 5).select(
        value.alias("id"), lit(None).cast("string").alias("nothing")
    )
    frequent_df = find_frequent_values(df, df.columns, share=0.0035, error=0.0004)
    estimated_counts = {
        row.id_value: row.estimated_rows for row in frequent_df.collect()
    }
    assert estimated_counts == {
        "early": pytest.approx(4000, abs=400),
        "even": pytest.approx(3984, abs=400),
    }
