"""Features on a catalog small enough to work out by hand, and checks that SQL cannot state."""

import math
import random
import unicodedata
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, lit

from shelfwise.operators.imputation import evaluate_imputation
from shelfwise.operators.joins import join_many_to_many
from shelfwise.operators.title_classifier import SMOOTHING, TitleClassifier
from shelfwise.plans import catalog, features, related, reviewers
from shelfwise.sources.inputs import PRODUCTS
from shelfwise.sources.stored import StoredTable
from tests.made_up import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    recorded_stages,
    read_table_rows,
)

CATALOG = [
    (
        "B1",
        "Red Bolt",
        "Acme",
        10.0,
        [["Tools", "Bolts"], ["Sale"]],
        [("Tools", 30), ("Sale", 5)],
        [("also_viewed", ["B2", "B3", "B3", "B9"]), ("also_bought", ["B2"])],
    ),
    ("B2", "", None, 20.0, [["Clothing, Shoes"]], [("", 7)], [("also_bought", ["B1"])]),
    ("B3", None, "007", 50.0, [[""]], [], [("also_viewed", [])]),
    ("B4", "unknown", None, None, [[]], None, None),
    (
        "B5",
        "Blue  Gear ",
        "Acme",
        100.0,
        None,
        [("Tools", 11)],
        [("also_viewed", ["B1", "B4"])],
    ),
    ("B6", "Red Gear", None, None, [["Tools"]], None, [("also_viewed", ["ZZ"])]),
]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (features.flatten_catalog_report, (6, 16, 151, 3, 2, 4, 1)),
        (features.also_viewed_report, (6, 25, 450, 4, 1.75, 35 / 12, 2)),
        (related.also_viewed_report_unreferenced, (6, 2, 50, 2100, 3)),
        (features.impute_report, (6, 45, 980, 0, 110 / 3, 3440 / 3, 0, 3)),
        (catalog.price_stats, (4, 45, (4900 / 3) ** 0.5, 35, 10, 100)),
    ],
)
def test_reports_worked_out_by_hand(spark, tmp_path, job, expected):
    assert_same_rows(
        job(spark, write_tables(tmp_path, products=CATALOG)).collect(), [expected]
    )


def test_hidden_prices_feed_no_fill(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        products=[*CATALOG, {"asin": "B7", "price": 14.0, "categories": [["Tools"]]}],
    )
    guesses = {
        "mean": [28, 28],
        "median": [20, 20],
        "category_median": [14, 20],
        "also_viewed_mean": [40, 20],
    }
    misses = {
        method: np.subtract(guess, [10, 100]) for method, guess in guesses.items()
    }
    assert_same_rows(
        evaluate_imputation(
            PRODUCTS.read(spark, data_dir), hidden=col("asin").isin("B1", "B5")
        ).collect(),
        [
            (method, 2, np.abs(miss).mean(), np.sqrt(np.square(miss).mean()))
            for method, miss in misses.items()
        ],
    )


def test_the_category_median_is_a_better_fill_than_the_catalog_mean(spark, large_dir):
    errors = {
        row.method: row.mean_absolute_error
        for row in features.price_fill_errors(spark, large_dir).collect()
    }
    assert errors["category_median"] < errors["mean"]


@pytest.mark.parametrize(
    "job", [catalog.brand_profile, reviewers.reviewer_category_mix]
)
def test_a_hundred_wide_ids_do_not_multiply_their_reviews(
    spark, tmp_path, monkeypatch, job
):
    def listing(asin, label):
        return {"asin": asin, "brand": f"L{label}", "categories": [[f"L{label}"]]}

    def recorded(*arguments):
        joined.append((pairs := join_many_to_many(*arguments)).count())
        return pairs

    rng, joined = random.Random(9), []
    products = [
        listing(f"W{number}", number + place)
        for number in range(100)
        for place in range(100)
    ]
    products += [listing(f"N{number}", number * 3) for number in range(100)]
    reviews = [(f"U{number}", f"W{number % 100}", 4.0) for number in range(20_000)]
    reviews += [
        (f"U{rng.randrange(60)}", f"{rng.choice('WN')}{rng.randrange(100)}", 1.0)
        for _ in range(200)
    ]
    data_dir = write_tables(
        tmp_path, files=2, products=products, reviews=[*reviews, ("V", "N1", 2.0)]
    )
    monkeypatch.setattr("shelfwise.operators.audiences.join_many_to_many", recorded)
    assert_matches_sql(job(spark, data_dir), job.__name__, data_dir)
    assert joined[0] < 2 * len(reviews), "a plain join would make 100 rows per review"


@pytest.mark.parametrize(
    "job", [catalog.brand_profile, reviewers.reviewer_category_mix]
)
def test_more_reviews_make_more_tasks_and_not_larger_ones(
    spark, tmp_path, monkeypatch, without_broadcast, job
):
    rng = random.Random(4)
    products = [
        {"asin": f"P{n}", "brand": f"L{n % 20}", "categories": [[f"L{n % 20}"]]}
        for n in range(200)
    ]
    reviews = [
        (f"U{rng.randrange(9000) if n % 3 else 0}", f"P{rng.randrange(210)}", 4.0)
        for n in range(30_000)
    ]
    data_dir = write_tables(tmp_path, files=4, products=products, reviews=reviews)
    monkeypatch.setattr("shelfwise.operators.joins.TASK_ROWS", 2000, raising=False)
    with recorded_stages(spark) as stages:
        assert_matches_sql(job(spark, data_dir), job.__name__, data_dir)
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) <= 2000
    )


def test_every_list_keeps_its_own_features_under_a_repeated_or_null_id(spark, tmp_path):
    copied = {
        "asin": "A",
        "price": 10.0,
        "related": [("x", ["B", "B", None, "Z"]), ("y", []), ("z", None)],
    }
    products = [
        copied,
        copied,
        {"asin": "A", "price": math.nan, "related": [("x", ["A", "B", "C", "C"])]},
        {"asin": "B", "price": 40.0, "related": []},
        {"asin": "C"},
        {"price": 7.0, "related": [("x", [None])]},
        {"related": [("x", ["A"])]},
    ]
    reviews = [
        ("U", "A", 1.0),
        ("U", "A", 3.0),
        ("U", "B", 4.0),
        ("U", "C", math.inf),
        ("U", None, 5.0),
    ]
    assert_same_rows(
        related.relation_features(
            spark, write_tables(tmp_path, files=3, products=products, reviews=reviews)
        ).collect(),
        [
            *[("A", "x", 4, 2, 40.0, 4.0), ("A", "y", 0, 0, None, None)] * 2,
            ("A", "x", 4, 4, 20.0, 2.5),
            (None, "x", 1, 0, None, None),
            (None, "x", 1, 1, 10.0, 2.0),
        ],
    )


@pytest.mark.parametrize("hot_entries", [0, 2])
def test_more_list_entries_make_more_tasks(
    spark, tmp_path, monkeypatch, without_broadcast, hot_entries
):
    rng = random.Random(5)
    lists = [
        ["P0"] * hot_entries
        + [f"P{rng.randrange(3000)}" for _ in range(10 - hot_entries)]
        for _ in range(3000)
    ]
    products = [
        {"asin": f"P{n}", "price": n / 4, "related": [("x", ids)]}
        for n, ids in enumerate(lists)
    ]
    data_dir = write_tables(
        tmp_path, files=4, products=products, reviews=[("U", "P0", 4.0)]
    )
    monkeypatch.setattr("shelfwise.operators.joins.TASK_ROWS", 2000)
    with recorded_stages(spark) as stages:
        assert_matches_sql(
            related.relation_features(spark, data_dir), "relation_features", data_dir
        )
    assert (
        max(stages, key=lambda stage: stage.shuffleReadRecords()).numTasks()
        >= 30_000 / 2000
    )


def test_stored_feature_vectors_fit_a_model_and_have_a_legend(spark, tmp_path):
    features.product_feature_vectors(
        spark, write_tables(tmp_path, products=CATALOG, reviews=[]), tmp_path
    )
    table = StoredTable(spark, f"{tmp_path}/product_feature_vectors")
    assert all(isinstance(row.features, SparseVector) for row in table.read().collect())
    assert (
        DecisionTreeRegressor(seed=1)
        .fit(table.read().withColumn("label", lit(1.0)))
        .numFeatures
        == 8
    )
    assert sorted(table.read("legend").collect())[3:] == [
        (3, "price", None),
        (4, "category", "Tools"),
        (5, "category", "Clothing, Shoes"),
        (6, "brand", "Acme"),
        (7, "brand", "007"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_categories_are_predicted_from_titles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = features.impute_category_from_title(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(r["asin"], r["title"]) for r in read_table_rows(data_dir, "products")],
    )
    learnt = {
        row["category"] for row in read_table_rows(data_dir, "products_processed")
    } - {None, ""}
    predictions = {
        ((row.title or "unknown").lower(), row.predicted_category) for row in rows
    }
    assert (
        len(dict(predictions)) == len(predictions)
        and {category for _, category in predictions} <= learnt
    )
    assert all(
        row.imputed_category == (row.category or row.predicted_category) for row in rows
    )
    if tables == "sample_dir":
        worded = [
            row
            for row in rows
            if row.category in learnt and len((row.title or "").split()) >= 3
        ]
        assert (
            np.mean([row.predicted_category == row.category for row in worded]) >= 0.88
        )


def predicted_category(spark, examples, title):
    classifier = TitleClassifier.fit(
        spark.createDataFrame(examples, "title string, category string")
    )
    return (
        classifier.predict(spark.createDataFrame([(title,)], "title string"))
        .first()
        .predicted_category
    )


def test_a_large_category_is_scored_however_many_small_ones_share_its_word(
    spark, without_broadcast
):
    small = [("set", f"Small {number}") for number in range(40)]
    assert (
        predicted_category(
            spark,
            [("tool set", "Tools")] * 50 + [("novel", "Books")] * 60 + small,
            "set",
        )
        == "Tools"
    )


def test_the_commonest_category_can_win_without_any_word_of_the_title(spark):
    examples = [("novel", "Books")] * 50 + [
        ("kite " + " ".join(map(str, range(49))), "Toys")
    ]
    assert predicted_category(spark, examples, "kite") == "Books"


def make_large_vocabulary_titles(spark):
    rng = random.Random(6)
    titles = [
        " ".join([*(f"w{word}" for word in rng.sample(range(30), 5)), f"r{n % 900}"])
        for n in range(3000)
    ]
    return spark.createDataFrame(
        [(title, f"C{rng.randrange(40)}") for title in titles], ["title", "category"]
    )


def test_titles_are_not_shuffled_once_per_category(spark):
    examples = make_large_vocabulary_titles(spark)
    classifier = TitleClassifier.fit(examples)
    with recorded_stages(spark) as stages:
        rows = classifier.predict(examples).collect()
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= 3 * len(rows)


def test_words_that_do_not_fit_the_broadcast_vote_all_the_same(spark, monkeypatch):
    examples = make_large_vocabulary_titles(spark)
    whole = TitleClassifier.fit(examples)
    monkeypatch.setattr(
        "shelfwise.operators.title_classifier.MAX_BROADCAST_BYTES", 100_000
    )
    split = TitleClassifier.fit(examples)
    assert (whole.rare_uses, split.rare_uses) == (0, 4)
    expected = whole.predict(examples).collect()
    for classifier in (split, replace(split, rare_uses=len(expected))):
        assert_same_rows(classifier.predict(examples).collect(), expected)


def test_predictions_are_those_of_naive_bayes_over_all_categories(spark, large_dir):
    def words(title):
        lower = (title or "unknown").lower()
        return set(
            "".join(
                sign if unicodedata.category(sign)[0] in "LMN" else " "
                for sign in lower
            ).split()
        )

    examples = [
        row
        for row in read_table_rows(large_dir, "products_processed")
        if row["category"]
    ]
    pairs = [
        (word, row["category"]) for row in examples for word in words(row["title"])
    ]
    sizes = Counter(row["category"] for row in examples)
    counts = Counter(pairs)
    uses, tokens = map(Counter, zip(*pairs))

    def likelihood(word, category):
        return (1 - SMOOTHING) * counts[word, category] / tokens[
            category
        ] + SMOOTHING * uses[word] / len(pairs)

    def best(title):
        known = words(title) & uses.keys()
        scores = {
            name: math.log(sizes[name])
            + sum(math.log(likelihood(w, name)) for w in known)
            for name in sizes
        }
        return min(scores, key=lambda name: (-round(scores[name], 9), name))

    rows = features.impute_category_from_title(spark, large_dir).collect()
    wrong = sum(row.predicted_category != best(row.title) for row in rows)
    assert rows and wrong == 0
