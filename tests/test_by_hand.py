"""Job tests against hand-computed results, to catch mistakes that a job shares with its equivalent SQL."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwise.cli import discover_jobs
from shelfwise.functions.reviews import START_OF_2018
from tests.made_up import write_tables
from tests.support import assert_same_rows

IN_2017 = START_OF_2018 - 1
IN_2018 = START_OF_2018

# A has two catalog rows with different brands and categories. C has no reviews, and Z is not in the catalog.
PRODUCTS = [
    (
        "A",
        "a",
        "Acme",
        10.0,
        [["Tools"]],
        [("Tools", 7)],
        [("also_viewed", ["B", "B", "Z"])],
    ),
    ("A", "a", "Best", 30.0, [["Toys"]], None, None),
    (
        "B",
        "b",
        "Acme",
        50.0,
        [["Tools", "Saws"]],
        None,
        [("also_bought", ["A", "C"]), ("also_viewed", [])],
    ),
    ("C", "c", "", None, None, None, None),
]
REVIEWS = [
    ("U1", "A", 5.0, "[1, 2]", IN_2017),
    ("U1", "B", 3.0, "[0, 0]", IN_2017),
    ("U2", "A", 1.0, "[3, 2]", IN_2017),
    ("U1", "A", 3.0, "[]", IN_2018),
    ("U3", "Z", 5.0, "[2, 2]", IN_2018),
    (None, "B", math.nan, None, IN_2018),
]
PROCESSED = [
    ("A", "a", "Toys"),
    ("B", "b", "Tools"),
    ("C", "c", "Toys"),
    ("D", "d", None),
]

EXPECTED = {
    "product_ratings": [("A", 3.0, 3), ("A", 3.0, 3), ("B", 3.0, 2), ("C", None, None)],
    "brand_profile": [("Acme", 2, 30.0, 5, 2, 3.0), ("Best", 1, 30.0, 3, 2, 3.0)],
    "reviewer_profile": [
        ("U1", 3, 11 / 3, 2017, 1, 2),
        ("U2", 1, 1.0, 2017, 3, 2),
        ("U3", 1, 5.0, 2018, 2, 2),
    ],
    "reviewer_category_mix": [("U1", 2, "Tools", 3, 0.6), ("U2", 2, "Tools", 1, 0.5)],
    "reviewer_cohorts": [
        (2017, 2017, 2, 3, 3.0),
        (2017, 2018, 1, 1, 3.0),
        (2018, 2018, 1, 1, 5.0),
    ],
    "helpful_votes_by_rating": [
        (5.0, 2, 0, 2, 0, 3, 4, 0.75),
        (3.0, 2, 1, 0, 0, 0, 0, None),
        (1.0, 1, 0, 1, 1, 3, 2, 1.5),
        (None, 1, 1, 0, 0, 0, 0, None),
    ],
    "category_links": [
        ("also_viewed", "Tools", "Tools", 2, 40.0),
        ("also_bought", "Tools", "Tools", 1, -40.0),
        ("also_bought", "Tools", "Toys", 1, -20.0),
        ("also_bought", "Tools", None, 1, None),
    ],
    "relation_features": [
        ("A", "also_viewed", 3, 2, 50.0, 3.0),
        ("B", "also_bought", 2, 2, 20.0, 3.0),
        ("B", "also_viewed", 0, 0, None, None),
    ],
    "also_viewed_inbound": [("A", 0, 0), ("B", 2, 1), ("C", 0, 0)],
    "category_path_counts": [
        (["Tools"], 1, 2, 30.0),
        (["Tools", "Saws"], 2, 1, 50.0),
        (["Toys"], 1, 1, 30.0),
    ],
    "top_products_per_category": [
        ("Tools", 1, "A", 3, 3.0),
        ("Tools", 2, "B", 2, 3.0),
        ("Toys", 1, "A", 3, 3.0),
    ],
    "super_category_counts": [("Tools", 2), ("Toys", 1)],
    "category_index": [("Toys", 0, 2, 2 / 3), ("Tools", 1, 1, 1 / 3)],
    "category_one_hot": [
        ("A", "Toys", 0, [1.0, 0.0]),
        ("B", "Tools", 1, [0.0, 1.0]),
        ("C", "Toys", 0, [1.0, 0.0]),
    ],
    "encode_new_products": [
        ("A", "Tools", "known", 1),
        ("A", "Toys", "known", 0),
        ("B", "Tools", "known", 1),
        ("C", None, "missing", 2),
    ],
    "impute_price_by_category": [
        ("A", "Tools", 10.0, "own"),
        ("A", "Toys", 30.0, "own"),
        ("B", "Tools", 50.0, "own"),
        ("C", None, 30.0, "catalog"),
    ],
    "merge_product_ratings": [
        ("A", 3.0, 3, "updated"),
        ("B", 3.0, 2, "updated"),
        ("Z", 5.0, 1, "inserted"),
    ],
    "product_feature_vectors": [
        ("A", 8, [0, 1, 2, 3, 4, 6], [3.0, 3.0, 7.0, 10.0, 1.0, 1.0]),
        ("A", 8, [0, 1, 2, 3, 5, 7], [3.0, 3.0, 0.0, 30.0, 1.0, 1.0]),
        ("B", 8, [0, 1, 2, 3, 4, 6], [3.0, 2.0, 0.0, 50.0, 1.0, 1.0]),
        ("C", 8, [0, 1, 2, 3], [0.0, 0.0, 0.0, 30.0]),
    ],
    "review_history_features": [
        ("U1", "A", IN_2017, 5.0, "train", None, None, None, None),
        ("U1", "B", IN_2017, 3.0, "train", None, None, None, None),
        ("U2", "A", IN_2017, 1.0, "train", None, None, None, None),
        ("U1", "A", IN_2018, 3.0, "test", 2, 3.0, 2, 4.0),
        ("U3", "Z", IN_2018, 5.0, "test", None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("by_hand")
    data_dir = write_tables(
        tmp_dir, products=PRODUCTS, reviews=REVIEWS, products_processed=PROCESSED
    )

    def run_job(job):
        return discover_jobs()[job](spark, data_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in (*EXPECTED, "baseline_rmse")}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED[job])


def test_baselines_fall_back_to_global_mean(results):
    # The global mean and A's mean are both 3, giving errors of 0 and 2. U1's mean is 4, giving an error of 1.
    errors = sorted(row.rmse for row in results["baseline_rmse"].result())
    assert errors == pytest.approx([math.sqrt(2), math.sqrt(2), math.sqrt(2.5)])
