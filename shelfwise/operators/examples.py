"""Examples for a rating model: rows of ``features`` (``array<double>``) and the label ``overall``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    explode,
    get,
    lit,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from shelfwise.functions.numbers import NUM_FOLDS, SEED, finite_or_null, assign_fold
from shelfwise.functions.vectors import is_valid_vector
from shelfwise.sources.local import create_local_df

FEATURE_COUNT = 12


def filter_valid_examples(
    examples: DataFrame, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Keep rows with a finite label and a complete vector of finite features."""
    return examples.where(is_valid_example(feature_count))


def is_valid_example(feature_count: int = FEATURE_COUNT) -> Column:
    """Check whether an example has a finite label and a complete vector of finite features."""
    return finite_or_null(col("overall")).isNotNull() & is_valid_vector(
        col("features"), feature_count
    )


def example_fold(num_folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """Assign a cross-validation fold based on ``example_id``. Fold 0 is the holdout set for a single split."""
    return assign_fold("example_id", folds=num_folds, seed=seed)


def feature_statistics(
    examples: DataFrame, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Compute summary statistics and label correlation for each feature over the valid examples."""
    value, label = col("value"), col("label")
    flagged = examples.withColumn("usable", is_valid_example(feature_count))
    # Add a placeholder row so every feature appears in the output even if the input is empty.
    padded = flagged.unionByName(
        create_local_df(examples.sparkSession, [{}], "usable boolean"),
        allowMissingColumns=True,
    )
    exploded = padded.select(
        "*", explode(lit(list(range(feature_count)))).alias("feature_index")
    ).select(
        "feature_index",
        "usable",
        when(col("usable"), get("features", "feature_index")).alias("value"),
        when(col("usable"), col("overall")).alias("label"),
    )
    both_vary = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = try_divide(
        covar_pop(value, label), stddev_pop(value) * stddev_pop(label)
    )
    return exploded.groupBy("feature_index").agg(
        count_if("usable").alias("usable_rows"),
        count_if(~col("usable")).alias("ignored_rows"),
        avg(value).alias("mean_value"),
        var_samp(value).alias("variance_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        when(both_vary, correlation).alias("label_correlation"),
    )
