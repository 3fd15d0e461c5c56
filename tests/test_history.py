"""Tests for rating history features on skewed review data. All IDs and ratings are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from shelfwise.operators.ordering import Timeline
from shelfwise.plans.models import review_history_features
from shelfwise.sources.workspace import CountedFrame
from tests.made_up import write_tables
from tests.support import assert_matches_sql, recorded_stages


@pytest.fixture
def reviews():
    def generate_id(prefix):
        return rng.choice(
            [None, f"{prefix}0", f"{prefix}0", f"{prefix}{rng.randrange(500)}"]
        )

    def generate_time():
        return rng.choice(
            [
                -(2**63),
                2**63 - 1,
                7,
                7,
                rng.randrange(40),
                *rng.sample(range(2_000_000_000), 3),
            ]
        )

    rng = random.Random(5)
    return [
        (
            generate_id("U"),
            generate_id("P"),
            float(rng.randint(1, 5)),
            None,
            generate_time(),
        )
        for _ in range(10_000)
    ]


def test_skewed_and_tied_reviews_are_shuffled_once_per_partition_key(
    spark, tmp_path, without_broadcast, reviews
):
    data_dir = write_tables(tmp_path, files=4, reviews=reviews)
    with recorded_stages(spark) as stages:
        features_df = review_history_features(spark, data_dir)
    assert_matches_sql(features_df, "review_history_features", data_dir)
    assert sum(
        stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
    ) < 5.5 * len(reviews)


def test_extreme_rating_does_not_affect_features_at_same_timestamp(spark, tmp_path):
    reviews = [
        ("U", "P", rating, None, timestamp)
        for rating, timestamp in [(3.0, 1), (1e300, 2), (1.0, 2)]
    ]
    features_df = review_history_features(
        spark, write_tables(tmp_path, reviews=reviews)
    ).where("unix_review_time = 2")
    assert [row[-4:] for row in features_df.collect()] == [(1, 3.0, 1, 3.0)] * 2


def test_query_planning_handles_many_range_boundaries(spark):
    df = spark.range(5000).selectExpr("string(id % 2) AS key", "id AS time")
    timeline = Timeline.of(CountedFrame(df, 5000), "key", "time")
    timeline.cuts.metrics["most"] = 1 << 17
    assert (
        timeline.with_totals_before(df, earlier=lit(1))
        .where("earlier != time div 2")
        .count()
        == 0
    )
