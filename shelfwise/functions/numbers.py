"""Numeric expressions and aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    lit,
    pmod,
    rint,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

# One of four folds gives the usual 25% holdout set. All random operations share the same seed.
NUM_FOLDS = 4
SEED = 102


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def round_half_even(value: Column, decimals: int = 2) -> Column:
    """Round as NumPy and pandas do: scale, round to the nearest integer with ties to even, and scale back."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def total(column: Column | str) -> Column:
    """Sum the column, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(column))


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Aggregate partial sums and counts into a mean; null if the total count is zero or null."""
    return try_divide(F.sum(numerator), F.sum(denominator))


def root_mean_squared_error(label: Column, prediction: Column) -> Column:
    """Compute the RMSE over rows that have both a label and a prediction."""
    error = label - prediction
    return sqrt(avg(error * error))


def assign_fold(
    *key_columns: Column | str, folds: Column | int = NUM_FOLDS, seed: int = SEED
) -> Column:
    """Assign a fold from 0 to ``folds - 1`` by hashing the key columns.

    Unlike ``randomSplit``, the assignment is independent of row order, file layout and task retries.
    """
    return pmod(xxhash64(lit(seed), *key_columns), lit(folds)).cast("int")
