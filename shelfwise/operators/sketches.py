"""Approximate statistics from fixed-size sketches, computed in one pass without shuffling the input rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    get,
    hll_sketch_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfwise.functions.numbers import finite_or_null, total
from shelfwise.functions.structs import record
from shelfwise.operators.frames import aggregate_to_rows

# Pre-aggregate sketches into this many groups so that no single task merges one from every input partition.
MERGE_GROUPS = 512


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percents: Sequence[int],
    keys: Sequence[str] = (),
    precision: int = 16_384,
) -> DataFrame:
    """Return the exact ``value_count`` and a quantile ``estimate`` per group, column (``metric``) and ``percent``.

    The estimate is a finite value of the column, taken from a KLL sketch (Karnin, Lang and Liberty, 2016). With
    99% confidence, its normalized rank error is below roughly ``3 / precision``.
    """

    def build_sketch(name: str) -> Column:
        value = finite_or_null(col(name).cast("double"))
        return record(
            sketch=kll_sketch_agg_double(value, precision), n=F.count(value)
        ).alias(name)

    def merge_sketches(name: str) -> Column:
        count = total(col(name)["n"])
        sketch = kll_merge_agg_double(col(name)["sketch"], precision)
        estimates = kll_sketch_get_quantile_double(
            sketch, lit([percent / 100 for percent in percents])
        )
        return record(
            metric=lit(name), value_count=count, estimates=when(count > 0, estimates)
        )

    sketches = (
        df.withColumn("_group", _merge_group())
        .groupBy(*keys, "_group")
        .agg(*map(build_sketch, columns))
    )
    return (
        aggregate_to_rows(sketches, map(merge_sketches, columns), keys)
        .select("*", posexplode(lit(list(percents))).alias("position", "percent"))
        .select(
            *keys,
            "metric",
            "percent",
            "value_count",
            get("estimates", "position").alias("estimate"),
        )
    )


def distinct_sketch(name: str, precision_bits: int = 14) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch, with a standard error of 0.8% by default."""
    # Hash the values first, because the sketch ignores empty strings.
    return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), precision_bits)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Return the values that make up roughly ``share`` or more of a string column's non-null rows.

    The count error is at most ``error`` times the row count, regardless of row order. Every value with a frequency
    of at least ``share + error`` is therefore reported, and none below ``share - error``.
    """
    # The frequent-items sketch's error is below ``3.5 / max_tracked`` times the row count.
    max_tracked = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (share - error))

    def build_sketch(name: str) -> Column:
        sketch = expr(
            f"approx_top_k_accumulate(`{name}`, {max_tracked}) FILTER (WHERE `{name}` IS NOT NULL)"
        )
        return struct(sketch.alias("sketch"), F.count(name).alias("rows")).alias(name)

    def merge_sketches(name: str) -> Column:
        sketch = call_function(
            "approx_top_k_combine", col(name)["sketch"], lit(max_tracked)
        )
        top_items = call_function("approx_top_k_estimate", sketch, lit(top_k)).alias(
            "top"
        )
        return struct(
            lit(name).alias("id_column"),
            total(col(name)["rows"]).alias("total_rows"),
            top_items,
        )

    grouped = df.withColumn("_group", _merge_group())
    sketches = grouped.groupBy("_group").agg(*map(build_sketch, columns))
    return (
        # Group by a constant key so that empty input yields no rows instead of an untyped sketch.
        aggregate_to_rows(sketches, map(merge_sketches, columns), [lit(True)])
        .select(
            "id_column", "total_rows", inline("top").alias("id_value", "estimated_rows")
        )
        .where(col("estimated_rows") >= share * col("total_rows"))
        .select("id_column", "id_value", "total_rows", "estimated_rows")
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_GROUPS))
