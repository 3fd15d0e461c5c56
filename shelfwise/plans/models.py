"""Jobs that train, tune and evaluate rating models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfwise.functions.reviews import START_OF_2018
from shelfwise.operators.evaluation import baseline_errors, errors_per_rating
from shelfwise.operators.examples import (
    FEATURE_COUNT,
    example_fold,
    feature_statistics,
    filter_valid_examples,
)
from shelfwise.operators.frames import union_with_label
from shelfwise.operators.history import with_rating_history
from shelfwise.operators.rating_model import CatalogRatingModel
from shelfwise.operators.selection import DepthSearch, cross_validate_depths
from shelfwise.operators.trees import RatingTree
from shelfwise.sources.inputs import PRODUCTS, RATING_TEST, RATING_TRAIN, REVIEWS
from shelfwise.sources.local import create_local_df
from shelfwise.sources.outputs import OutputFolder
from shelfwise.sources.stored import PART
from shelfwise.sources.workspace import scratch_scope


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training example to the ``fit`` (75%) or ``valid`` (25%) split."""
    split = when(example_fold() == 0, "valid").otherwise("fit")
    return RATING_TRAIN.read(spark, data_dir).select("example_id", split.alias("side"))


def feature_vector_summary(
    spark: SparkSession, data_dir: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Compute per-feature statistics for the training and test sets, as a sanity check before training."""
    return union_with_label(
        "dataset",
        train=feature_statistics(RATING_TRAIN.read(spark, data_dir), feature_count),
        test=feature_statistics(RATING_TEST.read(spark, data_dir), feature_count),
    )


@scratch_scope()
def review_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reviews as examples with point-in-time features computed only from earlier ratings.

    Reviews before 2018 go to the ``train`` part of the ``review_examples`` table, and the rest to ``test``.
    """
    reviews = REVIEWS.read(
        spark, data_dir, "reviewer_id", "asin", "unix_review_time", "overall"
    )
    examples = with_rating_history(reviews)
    dataset = when(col("unix_review_time") < START_OF_2018, "train").otherwise("test")
    table = OutputFolder.of(spark, data_dir, output_dir).table("review_examples")
    table.replace_routed(
        examples.withColumn(PART, dataset),
        dict.fromkeys(("train", "test"), examples.columns),
    )
    saved_df = union_with_label(
        "dataset", train=table.read("train"), test=table.read("test")
    )
    return saved_df.select(
        *reviews.columns, "dataset", *examples.drop(*reviews.columns).columns
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of predicting later ratings with simple means, as a baseline for rating models."""
    return baseline_errors(REVIEWS.read(spark, data_dir))


def rating_tree_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Fit the depth-5 rating tree and save its training and test RMSE."""
    tree = RatingTree.fit(_read_train_examples(spark, data_dir, feature_count))
    test_rows, test_rmse = tree.evaluate(
        _read_test_examples(spark, data_dir, feature_count)
    )
    row = {
        "train_rows": tree.train_rows,
        "test_rows": test_rows,
        "depth": tree.depth,
        "train_rmse": tree.train_rmse,
        "test_rmse": test_rmse,
    }
    schema = "train_rows bigint, test_rows bigint, depth int, train_rmse double, test_rmse double"
    output = OutputFolder.of(spark, data_dir, output_dir)
    return output.save_report(
        "rating_tree_report", create_local_df(spark, [row], schema)
    )


def tree_depth_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Tune tree depth on a 25% holdout set, evaluate the best model on the test set, and save every RMSE."""
    search = DepthSearch.run(
        _read_train_examples(spark, data_dir, feature_count),
        held_out=example_fold() == 0,
    )
    test_rows, test_rmse = search.best_tree.evaluate(
        _read_test_examples(spark, data_dir, feature_count)
    )
    validation_metrics = {
        f"valid_rmse_depth_{depth}": rmse for depth, rmse in search.valid_rmse.items()
    }
    row = {
        "train_rows": search.train_rows,
        "valid_rows": search.valid_rows,
        "test_rows": test_rows,
        **validation_metrics,
        "best_depth": search.best_depth,
        "test_rmse": test_rmse,
    }
    schema = (
        "train_rows bigint, valid_rows bigint, test_rows bigint, "
        f"{', '.join(f'{name} double' for name in validation_metrics)}, best_depth int, test_rmse double"
    )
    output = OutputFolder.of(spark, data_dir, output_dir)
    return output.save_report(
        "tree_depth_search", create_local_df(spark, [row], schema)
    )


def tree_depth_cross_validation(
    spark: SparkSession, data_dir: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Compare tree depths with 4-fold cross-validation, which is more stable than a single split."""
    return cross_validate_depths(_read_train_examples(spark, data_dir, feature_count))


def tree_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Fit and save the depth-5 tree, then reload it and write its predictions for every test example."""
    output = OutputFolder.of(spark, data_dir, output_dir)
    stored_model = output.model("rating_tree")
    with stored_model.replace() as model_dir:
        RatingTree.fit(_read_train_examples(spark, data_dir, feature_count)).save(
            spark, model_dir
        )
    predictions = RatingTree.load(spark, stored_model.folder()).score(
        RATING_TEST.read(spark, data_dir)
    )
    table = output.table("tree_predictions")
    return table.replace(predictions.select("example_id", "scored", "prediction"))


def tree_nodes(
    spark: SparkSession, data_dir: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Export the depth-5 tree as a table of nodes so its decision rules can be inspected."""
    return RatingTree.fit(
        _read_train_examples(spark, data_dir, feature_count)
    ).node_table(spark)


def tree_feature_importance(
    spark: SparkSession, data_dir: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Return the depth-5 tree's feature importances to guide feature selection."""
    return RatingTree.fit(
        _read_train_examples(spark, data_dir, feature_count)
    ).feature_importance(spark)


def tree_errors_by_rating(
    spark: SparkSession, data_dir: str, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Break down the depth-5 tree's test error by true rating."""
    tree = RatingTree.fit(_read_train_examples(spark, data_dir, feature_count))
    return errors_per_rating(tree, _read_test_examples(spark, data_dir, feature_count))


@scratch_scope()
def rating_model_from_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build product features, tune a tree on pre-2018 reviews, test on the rest, and save the model and report."""
    output = OutputFolder.of(spark, data_dir, output_dir)
    model, report = CatalogRatingModel.tune(
        REVIEWS.read(spark, data_dir), PRODUCTS.read(spark, data_dir)
    )
    with output.model("catalog_rating_model").replace() as model_dir:
        model.save(spark, model_dir)
    return output.save_report("rating_model_from_catalog", report)


def predict_product_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the next rating of every product, reviewed or not, with the saved catalog model.

    Runs ``rating_model_from_catalog`` first if the output directory has no saved model.
    """
    output = OutputFolder.of(spark, data_dir, output_dir)
    stored_model = output.model("catalog_rating_model")
    if not stored_model.exists():
        rating_model_from_catalog(spark, data_dir, output.root)
    model = CatalogRatingModel.load(spark, stored_model.folder())
    return model.predict(REVIEWS.read(spark, data_dir), PRODUCTS.read(spark, data_dir))


def _read_train_examples(
    spark: SparkSession, data_dir: str, feature_count: int
) -> DataFrame:
    return filter_valid_examples(RATING_TRAIN.read(spark, data_dir), feature_count)


def _read_test_examples(
    spark: SparkSession, data_dir: str, feature_count: int
) -> DataFrame:
    return filter_valid_examples(RATING_TEST.read(spark, data_dir), feature_count)
