"""Descriptive statistics of numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from shelfwise.functions.numbers import finite_or_null, ratio_of_sums, total
from shelfwise.operators.frames import union_all
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import ScratchTable

QUANTILES = {"min": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max": 1.0}

RANGE_ROWS = 20_000
MAX_RANGES = 10_000
# Twice the number of positions the quantiles need, so each compaction pass at least halves a series.
RANGES_PER_TASK = 16


def mean_variance_nulls(name: str) -> list[Column]:
    """Return the aggregates ``mean_<name>``, ``variance_<name>`` (sample) and ``num_nulls_<name>``."""
    return [*mean_variance(name), null_count(name)]


def mean_variance(name: str) -> list[Column]:
    """Return the aggregates ``mean_<name>`` and ``variance_<name>`` (sample)."""
    return [avg(name).alias(f"mean_{name}"), var_samp(name).alias(f"variance_{name}")]


def null_count(name: str) -> Column:
    """Return the aggregate ``num_nulls_<name>``."""
    return count_if(col(name).isNull()).alias(f"num_nulls_{name}")


def describe(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    *,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Compute exact summary statistics of each column's finite values, grouped by ``keys``.

    Returns one row per group and column (``metric``): ``rows``, ``count``, ``mean``, ``std`` (sample),
    ``min``, ``p25``, ``p50``, ``p75`` (interpolated), ``max``, and ``lower_median``, which is
    always an observed value.

    The input is scanned once to build a histogram of distinct values. ``percentile`` is avoided
    because it buffers an entire series in memory. Instead, a series too large for one task is
    range-partitioned, and each range that contains no quantile position is collapsed to one row.
    """
    series = [*keys, "metric"]
    values = _unpivot(df, columns, keys).withColumn("rows", lit(1))
    if not keys:
        # Add a placeholder row per column so it appears in the output even if the input is empty.
        placeholders = create_local_df(
            df.sparkSession, [{"metric": name} for name in columns], "metric string"
        )
        values = union_all([values, placeholders])
    histogram = values.groupBy(*series, "value").agg(
        total("rows").alias("rows"), lit(0.0).alias("scatter")
    )
    return _statistics(
        _compact_histogram(ScratchTable(histogram), series, range_rows), series
    )


def _unpivot(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keys``, ``metric`` and ``value``, replacing NaN and infinities with null."""
    numeric_df = df.select(
        *keys,
        *[finite_or_null(col(name).cast("double")).alias(name) for name in columns],
    )
    return numeric_df.unpivot(list(keys), list(columns), "metric", "value")


def _compact_histogram(
    histogram: ScratchTable, series: list[str], range_rows: int
) -> DataFrame:
    """Compact the histogram until each series fits in ``RANGES_PER_TASK`` ranges, preserving its statistics."""
    while histogram.row_count > RANGES_PER_TASK * range_rows:
        rows_per_range = max(range_rows, math.ceil(histogram.row_count / MAX_RANGES))
        max_series_rows = (
            histogram.rows.groupBy(*series).count().agg(F.max("count")).first()[0]
        )
        if max_series_rows <= RANGES_PER_TASK * rows_per_range:
            break
        partitioned = histogram.rows.repartitionByRange(
            math.ceil(histogram.row_count / rows_per_range), *series, "value"
        )
        # Range boundaries are sampled and may change on recomputation, so materialize before reading twice.
        materialized = ScratchTable(
            partitioned.withColumn("range", spark_partition_id()), replacing=histogram
        )
        histogram = ScratchTable(
            _collapse_non_quantile_ranges(materialized.rows, series),
            replacing=materialized,
        )
    return histogram.rows


def _collapse_non_quantile_ranges(
    partitioned: DataFrame, series: list[str]
) -> DataFrame:
    """Collapse each range without a quantile position to its mean, summing squared deviations in ``scatter``."""
    non_null_df = partitioned.where(col("value").isNotNull()).withColumn(
        "range", struct("range", *series)
    )
    mean = ratio_of_sums(col("value") * col("rows"), "rows")
    ranges = non_null_df.groupBy("range", *series).agg(
        greatest(F.min("value"), least(F.max("value"), mean)).alias("value"),
        F.sum("rows").alias("rows"),
    )
    positions = [
        round_func(_position(share))
        for share in QUANTILES.values()
        for round_func in (floor, ceil)
    ]
    has_quantile = reduce(or_, map(_contains_position, positions))
    centroids = _with_cumulative_counts(ranges, series).select(
        "range", when(~has_quantile, col("value")).alias("centre")
    )
    collapsed_value = coalesce("centre", "value")
    return (
        non_null_df.join(centroids, "range")
        .select(
            *series,
            collapsed_value.alias("value"),
            "rows",
            _sum_squared_deviations(collapsed_value).alias("scatter"),
        )
        .groupBy(*series, "value")
        .agg(F.sum("rows").alias("rows"), F.sum("scatter").alias("scatter"))
        .unionByName(partitioned.where(col("value").isNull()).drop("range"))
    )


def _statistics(histogram: DataFrame, series: list[str]) -> DataFrame:
    def value_at(position: Column) -> Column:
        return F.max(when(_contains_position(position), col("value")))

    def quantile(share: float) -> Column:
        position = _position(share)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    value_sum = F.sum(col("value") * col("rows")).over(Window.partitionBy(*series))
    count = F.max("count")
    return (
        _with_cumulative_counts(histogram, series)
        .withColumn("mean", try_divide(value_sum, col("count")))
        .groupBy(*series)
        .agg(
            F.sum("rows").alias("rows"),
            count.alias("count"),
            F.max("mean").alias("mean"),
            when(
                count > 1,
                sqrt(F.sum(_sum_squared_deviations(col("mean"))) / (count - 1)),
            ).alias("std"),
            *[quantile(share).alias(name) for name, share in QUANTILES.items()],
            value_at(floor(_position(0.5))).alias("lower_median"),
        )
    )


def _with_cumulative_counts(histogram: DataFrame, series: list[str]) -> DataFrame:
    """Add the cumulative (``reached``) and total (``count``) number of non-null values per series."""
    series_window = Window.partitionBy(*series)
    running_window = series_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    value_count = F.sum(when(col("value").isNotNull(), col("rows")).otherwise(0))
    return histogram.withColumns(
        {
            "reached": value_count.over(running_window),
            "count": value_count.over(series_window),
        }
    )


def _position(share: float) -> Column:
    return (col("count") - 1) * share


def _contains_position(position: Column) -> Column:
    return (col("reached") - col("rows") <= position) & (position < col("reached"))


def _sum_squared_deviations(centre: Column) -> Column:
    return col("scatter") + col("rows") * (col("value") - centre) ** 2
