"""Tests for rating trees, using a greedy NumPy tree with exhaustive split search as the reference."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from shelfwise.functions.reviews import START_OF_2018
from shelfwise.operators.examples import example_fold, filter_valid_examples
from shelfwise.operators.rating_model import (
    TEST_FOLD,
    VALIDATION_FOLD,
    CatalogRatingModel,
    build_rating_examples,
)
from shelfwise.operators.selection import DepthSearch
from shelfwise.operators.trees import RatingTree
from shelfwise.plans import models
from shelfwise.sources.inputs import PRODUCTS, RATING_TRAIN, REVIEWS
from shelfwise.sources.local import create_local_df
from shelfwise.sources.stored import StoredModel
from tests.made_up import write_tables
from tests.support import assert_same_rows, recorded_stages, run_sql, read_table_rows


def is_finite(number):
    return number is not None and math.isfinite(number)


def can_be_scored(row):
    return len(row["features"] or []) == 12 and all(map(is_finite, row["features"]))


def load_usable_examples(data_dir, table):
    rows = [
        row
        for row in read_table_rows(data_dir, table)
        if can_be_scored(row) and is_finite(row["overall"])
    ]
    return np.array([row["features"] for row in rows]), np.array(
        [row["overall"] for row in rows]
    )


def predict_with_reference_tree(features, labels, test_x, depth):
    """Fit a greedy regression tree with exhaustive split search and return its predictions for test_x."""
    best_gain, best_split = 1e-9, None
    for feature in range(features.shape[1] if depth and len(labels) > 1 else 0):
        order = np.argsort(features[:, feature])
        values = features[order, feature]
        n_left = np.arange(1, len(labels))
        gains = (
            np.cumsum(labels[order] - labels.mean())[:-1] ** 2
            * len(labels)
            / (n_left * n_left[::-1])
        )
        split_idx = np.argmax(np.where(values[1:] > values[:-1], gains, 0))
        if values[split_idx + 1] > values[split_idx] and gains[split_idx] > best_gain:
            best_gain = gains[split_idx]
            best_split = (feature, values[split_idx : split_idx + 2].mean())
    predictions = np.full(len(test_x), labels.mean())
    if best_split:
        for op in (np.less_equal, np.greater):
            train = op(features[:, best_split[0]], best_split[1])
            test = op(test_x[:, best_split[0]], best_split[1])
            predictions[test] = predict_with_reference_tree(
                features[train], labels[train], test_x[test], depth - 1
            )
    return predictions


def rmse(labels, predictions):
    return math.sqrt(np.mean((labels - predictions) ** 2))


def traverse_tree(nodes, features):
    node = nodes[1]
    yield node
    while node.feature_index is not None:
        node = nodes[
            2 * node.node_id + int(features[node.feature_index] > node.threshold)
        ]
        yield node


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_tree_rmse_is_close_to_reference(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    (x, y), (test_x, test_y) = load_usable_examples(
        data_dir, "rating_train"
    ), load_usable_examples(data_dir, "rating_test")
    report = models.rating_tree_report(spark, data_dir, tmp_path).first()
    assert report[:3] == (len(y), len(test_y), 5)
    assert report.train_rmse == pytest.approx(
        rmse(y, predict_with_reference_tree(x, y, x, 5)), rel=0.03
    )
    assert report.test_rmse == pytest.approx(
        rmse(test_y, predict_with_reference_tree(x, y, test_x, 5)), rel=0.05
    )
    assert (
        json.loads((tmp_path / "rating_tree_report.json").read_text())
        == report.asDict()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_tree_nodes_reproduce_predictions_and_errors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    (x, y), (test_x, test_y) = load_usable_examples(
        data_dir, "rating_train"
    ), load_usable_examples(data_dir, "rating_test")
    nodes = {
        node.node_id: node for node in models.tree_nodes(spark, data_dir).collect()
    }

    def predict(features):
        return list(traverse_tree(nodes, features))[-1].prediction

    labels_by_node = {node_id: [] for node_id in nodes}
    for features, label in zip(x, y):
        for node in traverse_tree(nodes, features):
            labels_by_node[node.node_id].append(label)
    assert_same_rows(
        [
            (node.node_id, node.train_rows, node.prediction, node.impurity)
            for node in nodes.values()
        ],
        [
            (node_id, len(labels), np.mean(labels), np.var(labels))
            for node_id, labels in labels_by_node.items()
        ],
    )
    assert_same_rows(
        models.tree_predictions(spark, data_dir).collect(),
        [
            (
                row["example_id"],
                can_be_scored(row),
                predict(row["features"]) if can_be_scored(row) else None,
            )
            for row in read_table_rows(data_dir, "rating_test")
        ],
    )
    predictions_by_label = {
        label: np.array([predict(row) for row in test_x[test_y == label]])
        for label in set(test_y)
    }
    assert_same_rows(
        models.tree_errors_by_rating(spark, data_dir).collect(),
        [
            (label, len(p), abs(label - y.mean()), p.mean(), rmse(label, p))
            for label, p in predictions_by_label.items()
        ],
    )
    report = models.rating_tree_report(spark, data_dir).first()
    assert report.train_rmse == pytest.approx(rmse(y, [predict(row) for row in x]))
    assert report.test_rmse == pytest.approx(
        rmse(test_y, [predict(row) for row in test_x])
    )


def test_feature_importance_matches_spark_ml(spark, sample_dir):
    model = RatingTree.fit(
        filter_valid_examples(RATING_TRAIN.read(spark, sample_dir))
    ).model
    rows = models.tree_feature_importance(spark, sample_dir).collect()
    assert [row.importance for row in rows] == pytest.approx(
        list(model.featureImportances)
    )
    assert sum(row.splits for row in rows) == model.numNodes // 2


def test_fit_scans_input_once_and_leaves_no_cached_rdds(spark, large_dir):
    examples = RATING_TRAIN.read(spark, large_dir)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with recorded_stages(spark) as stages:
        RatingTree.fit(filter_valid_examples(examples), max_depth=1)
    assert sum(stage.inputRecords() for stage in stages) < 1.1 * examples.count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize("weighted", [False, True])
def test_tree_matches_spark_ml_on_edge_cases_and_duplicates(
    spark, awkward_dir, weighted
):
    valid_examples = filter_valid_examples(RATING_TRAIN.read(spark, awkward_dir))
    examples = valid_examples.unionByName(valid_examples)
    regressor = DecisionTreeRegressor(labelCol="overall", minInfoGain=1e-12, seed=102)
    if weighted:
        examples = examples.withColumn("weight", pmod("example_id", lit(3)) + 1)
        regressor.setWeightCol("weight")
    expected = regressor.fit(
        examples.withColumn("features", array_to_vector("features"))
    )
    tree = RatingTree.fit(examples)
    assert (
        tree.depth > 0
        and tree.model.toDebugString.splitlines()[1:]
        == expected.toDebugString.splitlines()[1:]
    )


def test_model_is_none_only_for_empty_training_set(spark):
    featureless = create_local_df(
        spark,
        [{"features": [], "overall": 5.0}],
        "features array<double>, overall double",
    )
    assert RatingTree.fit(filter_valid_examples(featureless)).model is None
    with pytest.raises(IllegalArgumentException, match="number of features"):
        RatingTree.fit(featureless)


def test_depth_search_rmse_matches_separate_fit_per_depth(spark, large_dir):
    examples = filter_valid_examples(RATING_TRAIN.read(spark, large_dir))
    is_holdout = example_fold() == 0
    search = DepthSearch.run(examples, is_holdout)
    vectors = examples.withColumn("features", array_to_vector("features"))
    for depth, error in search.valid_rmse.items():
        regressor = DecisionTreeRegressor(
            labelCol="overall", maxDepth=depth, minInfoGain=1e-12, seed=102
        )
        predictions = regressor.fit(vectors.where(~is_holdout)).transform(
            vectors.where(is_holdout)
        )
        assert error == pytest.approx(
            RegressionEvaluator(labelCol="overall").evaluate(predictions), rel=1e-9
        )


def test_depth_search_and_cross_validation_match_reference_on_independent_split(
    spark, large_dir
):
    x, y = load_usable_examples(large_dir, "rating_train")
    holdout = np.random.default_rng(6).random(len(y)) < 0.25
    expected = {
        depth: rmse(
            y[holdout],
            predict_with_reference_tree(x[~holdout], y[~holdout], x[holdout], depth),
        )
        for depth in (5, 7, 9, 12)
    }

    report = models.tree_depth_search(spark, large_dir).first()
    errors = {depth: report[f"valid_rmse_depth_{depth}"] for depth in expected}
    assert errors == pytest.approx(expected, rel=0.1)
    assert report.best_depth == min(errors, key=errors.get)
    assert report.test_rmse == pytest.approx(errors[report.best_depth], rel=0.1)
    assert report.train_rows == len(y) and abs(
        report.valid_rows - len(y) / 4
    ) < 5 * math.sqrt(3 * len(y) / 16)

    rows = models.tree_depth_cross_validation(spark, large_dir).collect()
    assert {row.max_depth: row.mean_rmse for row in rows} == pytest.approx(
        expected, rel=0.05
    )
    assert [row for row in rows if row.chosen] == [
        min(rows, key=lambda row: row.mean_rmse)
    ]
    for row in rows:
        assert (row.train_rows, len(row.fold_rmse)) == (len(y), 4)
        assert (row.fold_rmse[0], row.mean_rmse) == pytest.approx(
            (errors[row.max_depth], np.mean(row.fold_rmse))
        )


def test_depth_selection_breaks_ties_by_smallest_depth(spark, tmp_path):
    rows = [
        (number, [float(number % 4)] * 12, 1.0 + number % 4) for number in range(200)
    ]
    data_dir = write_tables(tmp_path, rating_train=rows, rating_test=rows)
    assert models.tree_depth_search(spark, data_dir).first()[3:] == (0, 0, 0, 0, 5, 0)
    assert [
        row.max_depth
        for row in models.tree_depth_cross_validation(spark, data_dir).collect()
        if row.chosen
    ] == [5]


def test_constant_label_produces_single_leaf(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        rating_train=[(number, [float(number)] * 12, 4.1) for number in range(500)],
    )
    assert_same_rows(
        models.tree_nodes(spark, data_dir).collect(), [(1, None, None, 500, 4.1, 0.0)]
    )


def test_unsplittable_leaf_reports_variance_as_impurity(spark, tmp_path):
    rows = [
        (number, [float(number % 2)] * 12, 1.0 + number % 4) for number in range(40)
    ]
    data_dir = write_tables(tmp_path, rating_train=rows, rating_test=rows)
    expected = [(1, 40, 2.5, 1.25), (2, 20, 2.0, 1.0), (3, 20, 3.0, 1.0)]
    assert_same_rows(
        models.tree_nodes(spark, data_dir).drop("feature_index", "threshold").collect(),
        expected,
    )
    assert models.rating_tree_report(spark, data_dir).collect() == [
        (40, 40, 1, 1.0, 1.0)
    ]


def test_metrics_and_predictions_are_null_without_valid_training_rows(spark, tmp_path):
    example = (1, [1.0] * 12, 3.0)
    data_dir = write_tables(
        tmp_path, rating_train=[(1, [1.0], 3.0)], rating_test=[example]
    )
    assert models.rating_tree_report(spark, data_dir).collect() == [
        (0, 1, 0, None, None)
    ]
    assert models.tree_depth_search(spark, data_dir).collect() == [
        (0, 0, 1, *[None] * 6)
    ]
    assert models.tree_predictions(spark, data_dir).collect() == [(1, False, None)]
    assert models.tree_errors_by_rating(spark, data_dir).collect() == [
        (3.0, 1, None, None, None)
    ]
    assert models.tree_nodes(spark, data_dir).isEmpty()


def test_single_training_row_fits_tree_but_selects_no_depth(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, rating_train=[(1, [1.0] * 12, 3.0)], rating_test=[]
    )
    assert models.rating_tree_report(spark, data_dir).collect() == [
        (1, 0, 0, 0.0, None)
    ]
    assert models.tree_depth_search(spark, data_dir).first()[3:] == (None,) * 6
    rows = models.tree_depth_cross_validation(spark, data_dir).collect()
    assert {row[1:] for row in rows} == {(1, None, None, False)}


def test_holdout_split_is_unbiased_and_independent_of_file_layout(
    spark, sample_dir, tmp_path
):
    rows = sorted(
        read_table_rows(sample_dir, "rating_train"), key=lambda row: row["example_id"]
    )
    split_by_id = dict(models.holdout_split(spark, sample_dir).collect())
    assert len(split_by_id) == len(rows) and set(split_by_id.values()) == {
        "fit",
        "valid",
    }
    rows_by_label = [
        [row for row in rows if row["overall"] == label] for label in range(1, 6)
    ]
    for group in (rows, rows[: len(rows) // 2], *rows_by_label):
        holdout_count = sum(split_by_id[row["example_id"]] == "valid" for row in group)
        assert abs(holdout_count - len(group) / 4) <= 5 * math.sqrt(3 * len(group) / 16)
    reordered_dir = write_tables(tmp_path, files=5, rating_train=rows[::-1])
    assert dict(models.holdout_split(spark, reordered_dir).collect()) == split_by_id


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_catalog_model_is_evaluated_on_temporal_split_and_saved(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    _, expected = run_sql(
        data_dir,
        f"""WITH examples AS (
                SELECT overall, unix_review_time >= {START_OF_2018} AS later
                FROM reviews SEMI JOIN products USING (asin) WHERE isfinite(overall))
            SELECT count(*) FILTER (NOT later), count(*) FILTER (later),
                sqrt(avg((overall - (SELECT avg(overall) FROM examples WHERE NOT later)) ** 2) FILTER (later))
            FROM examples""",
    )
    report = models.rating_model_from_catalog(spark, data_dir, tmp_path).first()
    assert_same_rows(
        [(report.train_rows, report.test_rows, report.baseline_rmse)], expected
    )
    if tables == "sample_dir":
        assert (
            report.best_depth in (5, 7, 9, 12)
            and report.test_rmse < report.baseline_rmse
        )

    stored_model = StoredModel(spark, f"{tmp_path}/catalog_rating_model")
    model_dir = stored_model.folder()
    predictions = dict(
        models.predict_product_ratings(spark, data_dir, tmp_path).collect()
    )
    assert stored_model.folder() == model_dir
    assert set(predictions) == {
        row["asin"] for row in read_table_rows(data_dir, "products")
    } - {None}
    assert all(1 <= prediction <= 5 for prediction in predictions.values())

    reviews = REVIEWS.read(spark, data_dir)
    is_test = col("unix_review_time") >= START_OF_2018
    scored = CatalogRatingModel.load(spark, model_dir).predict(
        reviews.where(~is_test), PRODUCTS.read(spark, data_dir)
    )
    test_rows = reviews.where(is_test).join(scored, "asin").collect()
    residuals = np.array(
        [row.overall - row.prediction for row in test_rows if is_finite(row.overall)]
    )
    assert report.test_rmse == (
        pytest.approx(rmse(residuals, 0)) if len(residuals) else None
    )


def test_rating_features_have_no_target_leakage(spark):
    rng = random.Random(8)
    rows = [
        {
            "asin": "P1",
            "overall": float(rng.randint(1, 5)),
            "unix_review_time": START_OF_2018 + offset,
        }
        for offset in range(-200, 50)
    ]
    features = spark.sql(
        "SELECT 'P1' AS asin, CAST(array() AS ARRAY<DOUBLE>) AS product_features"
    )
    examples = build_rating_examples(
        create_local_df(spark, rows, REVIEWS.schema), features
    )
    totals = (
        examples.groupBy("fold")
        .agg(F.sum(col("weight") * col("overall")), F.sum("weight"))
        .collect()
    )
    assert sum(count for _, _, count in totals) == len(rows)
    for example in examples.collect():
        excluded_folds = (
            {TEST_FOLD}
            if example.fold == TEST_FOLD
            else {TEST_FOLD, VALIDATION_FOLD, example.fold}
        )
        rating_sum, count = np.sum(
            [row[1:] for row in totals if row.fold not in excluded_folds], axis=0
        )
        assert example.features == pytest.approx(
            [rating_sum / count, count * 4 / (5 - len(excluded_folds))]
        )
        assert example.features[1] == pytest.approx(
            200, rel=0.2
        ), "every fold must see the count on one scale"


def test_predictions_reuse_model_saved_with_default_arguments(
    spark, tmp_path, monkeypatch
):
    reviews = [(f"U{number}", "P1", 4.0, None, number) for number in range(40)]
    data_dir = write_tables(tmp_path, products=[{"asin": "P1"}], reviews=reviews)
    models.rating_model_from_catalog(spark, data_dir)
    monkeypatch.setattr(CatalogRatingModel, "tune", None)
    assert models.predict_product_ratings(spark, data_dir).collect() == [("P1", 4.0)]
