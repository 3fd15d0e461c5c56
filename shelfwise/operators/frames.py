"""Helpers for combining multiple results into one DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, /, **dfs: DataFrame) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def aggregate_to_rows(
    df: DataFrame, agg_structs: Iterable[Column], keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute structs of aggregates grouped by ``keys`` in one pass, returning one row per struct and group."""
    aggregated = df.groupBy(*keys).agg(array(*agg_structs).alias("_rows"))
    return aggregated.select("*", inline("_rows")).drop("_rows")
