"""Expressions on vectors, which are plain ``array<double>`` columns unless they are meant for Spark ML."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    concat,
    from_json,
    lit,
    split,
    to_json,
)
from pyspark.sql.types import StructType

from shelfwise.functions.structs import record


def zeros(size: Column | int) -> Column:
    """Build a zero vector of the given size."""
    return array_repeat(lit(0.0), size)


def one_hot(index: Column, size: int) -> Column:
    """Build a vector with 1.0 at the zero-based index and 0.0 elsewhere."""
    return concat(zeros(index), array(lit(1.0)), zeros(size - 1 - index))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a Spark ML sparse vector from ascending indices. Parsing JSON is the only way to create one in SQL."""
    fields = record(type=lit(0), size=lit(size), indices=indices, values=values)
    return from_json(
        to_json(record(vector=fields)), StructType().add("vector", VectorUDT())
    )["vector"]


def constant_vector(values: Sequence[float]) -> Column:
    """Build a literal vector, passed to the JVM as a single string because it may have thousands of elements."""
    return split(lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def is_valid_vector(vector: Column, size: int) -> Column:
    """Check whether the vector has exactly ``size`` elements, all finite. Never returns null."""
    # With no match, array_contains returns null if any element is null, so those vectors are rejected too.
    has_no_nan = ~array_contains(vector, math.nan)
    is_finite = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return coalesce((array_size(vector) == size) & has_no_nan & is_finite, lit(False))
