"""Rating model evaluation: mean-rating baselines and decision tree error by rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, var_pop, when

from shelfwise.functions.numbers import (
    finite_or_null,
    ratio_of_sums,
    root_mean_squared_error,
    total,
)
from shelfwise.functions.reviews import START_OF_2018
from shelfwise.operators.trees import RatingTree


def filter_dated_ratings(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a finite rating and a non-null timestamp."""
    return reviews.where(
        finite_or_null(col("overall")).isNotNull() & col("unix_review_time").isNotNull()
    )


def baseline_errors(reviews: DataFrame, test_start: int = START_OF_2018) -> DataFrame:
    """Compute the test RMSE of predicting the global, per-product or per-reviewer mean training rating.

    The squared error of a constant prediction for a group is derived from the count, mean and variance
    of its ratings. Each predictor therefore needs one aggregation and no join against the reviews.
    """
    ratings = filter_dated_ratings(reviews)
    is_test = col("unix_review_time") >= test_start
    train_rating = when(~is_test, col("overall"))
    test_rating = when(is_test, col("overall"))
    global_mean = lit(ratings.where(~is_test).agg(avg("overall")).first()[0]).cast(
        "double"
    )

    def evaluate_baseline(predictor: str, key: str | None) -> DataFrame:
        group_stats = (
            ratings.groupBy(key) if key else ratings.where(is_test).groupBy()
        ).agg(
            avg(train_rating).alias("learnt"),
            count(test_rating).alias("rows"),
            avg(test_rating).alias("mean"),
            var_pop(test_rating).alias("variance"),
        )
        uses_fallback = (
            col(key).isNull() | col("learnt").isNull() if key else lit(False)
        )
        prediction = (
            when(~uses_fallback, col("learnt")).otherwise(global_mean)
            if key
            else global_mean
        )
        sum_squared_errors = col("rows") * (
            col("variance") + (col("mean") - prediction) ** 2
        )
        return group_stats.agg(
            lit(predictor).alias("predictor"),
            total("rows").alias("test_rows"),
            total(when(uses_fallback, col("rows"))).alias("fallback_rows"),
            sqrt(ratio_of_sums(sum_squared_errors, "rows")).alias("rmse"),
        )

    keyed_errors = evaluate_baseline("product_mean", "asin").unionByName(
        evaluate_baseline("reviewer_mean", "reviewer_id")
    )
    return evaluate_baseline("global_mean", None).unionByName(keyed_errors)


def errors_per_rating(tree: RatingTree, examples: DataFrame) -> DataFrame:
    """Compute the tree's mean prediction and RMSE, and the training-mean baseline RMSE, per true rating."""
    label = col("overall")
    return (
        tree.score(examples)
        .groupBy(label)
        .agg(
            count("*").alias("test_rows"),
            F.abs(label - lit(tree.train_mean)).alias("baseline_rmse"),
            avg("prediction").alias("mean_prediction"),
            root_mean_squared_error(label, col("prediction")).alias("rmse"),
        )
    )
