"""Tests for repeated reviews of a product by the same reviewer. All review data is synthetic."""

import math

import pytest

from shelfwise.plans.quality import repeated_reviews
from tests.made_up import write_tables
from tests.support import assert_matches_sql, assert_same_rows, recorded_stages

UNIQUE_REVIEWS = [
    (f"U{n % 5000}", f"P{n // 5000}", 4.0, "[0, 0]", n) for n in range(20_000)
]
EDGE_CASE_REVIEWS = [
    *[("copies", "P", 5.0, "[1, 2]", 7)] * 3,
    *[
        ("blanks", "P", rating, None, None)
        for rating in (None, math.nan, math.inf, -math.inf)
    ],
    *[("ratings", "P", rating, "[0, 0]", 7) for rating in (None, 4.0, 2.0, 4.0)],
    *[("votes", "P", 3.0, votes, 7) for votes in (None, "", "[0, 0]", "[0,0]")],
    *[("times", "P", 3.0, "[0, 0]", time) for time in (None, 0, 0)],
    *[("zeros", "P", rating, "[0, 0]", 7) for rating in (-0.0, 0.0)],
    *[("", "", -0.0, None, None)] * 2,
    *[
        (None, "P", 1.0, None, 7),
        ("copies", None, 1.0, None, 7),
        (None, None, None, None, None),
    ]
    * 2,
    ("Copies", "P", 5.0, "[1, 2]", 7),
    ("copies", "P ", 5.0, "[1, 2]", 7),
]


@pytest.mark.parametrize("sampled", [0.0, 1.0], ids=["ordinary pairs", "hot pairs"])
def test_edge_cases_match_hand_computed_results(spark, tmp_path, monkeypatch, sampled):
    monkeypatch.setattr("shelfwise.operators.joins.HOT_KEY_SAMPLE", sampled)
    rows = repeated_reviews(
        spark, write_tables(tmp_path, files=3, reviews=EDGE_CASE_REVIEWS)
    ).collect()
    expected = [
        ("copies", "P", 3, 1, 5.0, 5.0),
        ("blanks", "P", 4, 1, None, None),
        ("ratings", "P", 4, 3, 2.0, 4.0),
        ("votes", "P", 4, 4, 3.0, 3.0),
        ("times", "P", 3, 2, 3.0, 3.0),
        ("zeros", "P", 2, 1, 0.0, 0.0),
        ("", "", 2, 1, 0.0, 0.0),
    ]
    assert_same_rows(rows, expected)
    assert "-0.0" not in str(rows)


def test_reviews_are_shuffled_once(spark, tmp_path):
    reviews = UNIQUE_REVIEWS + EDGE_CASE_REVIEWS
    data_dir = write_tables(tmp_path, files=4, reviews=reviews)
    with recorded_stages(spark) as stages:
        assert_matches_sql(
            repeated_reviews(spark, data_dir), "repeated_reviews", data_dir
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * len(reviews)


def test_hot_key_duplicates_are_aggregated_before_shuffle(spark, tmp_path):
    hot_key_reviews = [("U0", "P0", 4.0, "[0, 0]", n % 50) for n in range(10_000)]
    data_dir = write_tables(
        tmp_path, files=4, reviews=UNIQUE_REVIEWS + EDGE_CASE_REVIEWS + hot_key_reviews
    )
    with recorded_stages(spark) as stages:
        assert_matches_sql(
            repeated_reviews(spark, data_dir), "repeated_reviews", data_dir
        )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * len(
        UNIQUE_REVIEWS
    )
