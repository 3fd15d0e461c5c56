"""Skew-aware joins.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. Here
one side is nearly always an aggregate on the join key, which rules that out, so hot keys are salted.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shelfwise.session import shuffle_partitions
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import CountedFrame, ScratchTable

log = logging.getLogger(__name__)

SALT = "_salt"
ROW_ID = "_row_id"

# Fraction of rows sampled to detect hot keys. Affects only partition balance, never the result.
HOT_KEY_SAMPLE = 0.02

# Files can be highly compressed, so broadcasting is limited by row count as well as by size in bytes.
MAX_BROADCAST_ROWS = 1_000_000

# Rows per block in a many-to-many join. A pair of blocks produces at most roughly this number squared.
BLOCK_ROWS = 256

# Target number of narrow rows for one task to sort or group.
TASK_ROWS = 500_000


def estimate_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return a partition count that uses all cores and limits each task to about ``TASK_ROWS`` rows.

    AQE sizes tasks by compressed bytes, which greatly underestimates the memory that narrow rows need.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(row_count / TASK_ROWS))


def lookup_join(
    rows: DataFrame,
    table: DataFrame | CountedFrame,
    key: str,
    how: str = "left",
    *,
    counted_small: bool = False,
    skewed_like: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per key. Null keys never match.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The table is broadcast if it is within
    the broadcast limits, or if the caller has already counted it and sets ``counted_small``. Otherwise
    a salted shuffle join is used, after a pass to detect hot keys. If ``rows`` is expensive to compute,
    that pass can read the same key from ``skewed_like`` instead. ``partitions`` sets the minimum number
    of partitions for the shuffle.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join.")
    lookup_df = table.rows if isinstance(table, CountedFrame) else table
    if counted_small or within_broadcast_limit(table):
        # Without the hint, AQE may still fall back to an unsalted shuffle join.
        return rows.join(broadcast(lookup_df), key, how)
    salted = SaltedRows.of(rows, key, skewed_like, partitions)
    # The merge hint stops Spark from broadcasting a table that has small files but many rows.
    return salted.join(
        (
            lookup_df.hint("merge")
            if _within_broadcast_byte_limit(lookup_df)
            else lookup_df
        ),
        how,
    )


def count_row_occurrences(
    rows: DataFrame, key: str, partitions: int, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Return the distinct rows with their ``count``, hash-partitioned by ``key`` into ``partitions`` partitions.

    Rows are repartitioned before aggregation, so no task holds the groups of a whole input split.
    Hot keys are pre-aggregated per salt bucket.
    """
    salted = SaltedRows.of(rows, key, skewed_like, partitions)
    counts = salted.rows.groupBy(*salted.rows.columns).count()
    if salted.slices is None:
        return counts
    return (
        counts.repartition(partitions, key)
        .groupBy(*rows.columns)
        .agg(F.sum("count").alias("count"))
    )


def split_hot_keys(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose composite key is rare enough to fit in one task and those with a hot key.

    Rows with the same keys stay together. Detecting hot keys takes one pass over the key columns.
    """
    hashed = rows.withColumn("_hot_key", xxhash64(*keys))
    hot_keys = _get_hot_key_salt_counts(hashed, "_hot_key", None)
    if hot_keys is None:
        return rows, rows.limit(0)
    regular_rows, hot_rows = (
        hashed.join(broadcast(hot_keys), "_hot_key", how)
        for how in ("left_anti", "left_semi")
    )
    return regular_rows.drop("_hot_key"), hot_rows.drop("_hot_key")


def within_broadcast_limit(table: DataFrame | CountedFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold`` and ``MAX_BROADCAST_ROWS``.

    The bytes are Spark's estimate from the files that the table is computed from. Rows are counted
    only if those files are small, so the count is cheap.
    """
    if isinstance(table, CountedFrame):
        return table.row_count <= MAX_BROADCAST_ROWS and _within_broadcast_byte_limit(
            table.rows
        )
    return _within_broadcast_byte_limit(table) and table.count() <= MAX_BROADCAST_ROWS


def _within_broadcast_byte_limit(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


@contextmanager
def kept_for_joins(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Materialize a lookup table with few rows per key so that repeated joins do not recompute or shuffle it."""
    materialized = ScratchTable(table)
    rows = materialized.rows
    if not within_broadcast_limit(materialized):
        rows = (
            rows.repartition(shuffle_partitions(rows.sparkSession), key)
            .sortWithinPartitions(key)
            .persist()
        )
    try:
        yield rows
    finally:
        rows.unpersist()


def distinct_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``asin``."""
    return df.select("asin").where(col("asin").isNotNull()).distinct()


def anti_join_aggregated(
    aggregated: DataFrame, excluded_keys: DataFrame, key: str
) -> DataFrame:
    """Return the aggregated rows whose key is not in ``excluded_keys``, which must be distinct.

    Uses a left join and a null filter because the optimizer may push an anti join below the aggregate,
    where the keys are still skewed. Outer joins are not pushed down.
    """
    joined = aggregated.join(
        excluded_keys.select(key, lit(True).alias("_found")), key, "left"
    )
    return joined.where(col("_found").isNull()).drop("_found")


@dataclass(frozen=True)
class SaltedRows:
    """Rows whose hot keys are split into salt buckets, reusable across joins on that key.

    A key is hot if it would fill over half of an average shuffle partition. The broadcast table of salt
    counts, ``slices``, therefore has at most two rows per shuffle partition regardless of data size.
    """

    rows: DataFrame
    key: str
    slices: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        skewed_like: DataFrame | None = None,
        partitions: int | None = None,
    ) -> SaltedRows:
        """Detect hot keys, including null, in one pass over the key column and salt them.

        If ``partitions`` is set, salt counts are sized for that many partitions and the rows are repartitioned.
        """
        salt_counts = _get_hot_key_salt_counts(
            rows if skewed_like is None else skewed_like, key, partitions
        )
        # Salt by input partition ID: unlike a random salt it is stable across task retries, and
        # unlike a row hash it also spreads duplicate rows.
        salt = pmod(spark_partition_id(), _salt_count())
        salted = cls(
            rows if salt_counts is None else _with_salt(rows, key, salt_counts, salt),
            key,
            salt_counts,
        )
        if partitions is None:
            return salted
        return replace(
            salted, rows=salted.rows.repartition(partitions, *salted._join_columns)
        )

    def persisted(self, max_partitions: int) -> SaltedRows:
        """Repartition, sort and cache the rows so that later joins shuffle only the other side."""
        partitions = min(max_partitions, shuffle_partitions(self.rows.sparkSession))
        partitioned = self.rows.repartition(
            partitions, *self._join_columns
        ).sortWithinPartitions(*self._join_columns)
        return replace(self, rows=partitioned.persist())

    def join(self, table: DataFrame, how: str) -> DataFrame:
        """Join to ``table``, replicating its hot-key rows once per salt value."""
        if self.slices is not None:
            all_salts = explode(sequence(lit(0), _salt_count() - 1))
            table = _with_salt(table, self.key, self.slices, all_salts)
        return self.rows.join(table, self._join_columns, how).drop(SALT)

    @property
    def _join_columns(self) -> list[str]:
        return [self.key] if self.slices is None else [self.key, SALT]


def _get_hot_key_salt_counts(
    rows: DataFrame, key: str, partitions: int | None
) -> DataFrame | None:
    spark = rows.sparkSession
    bucket_count = 2 * (partitions or shuffle_partitions(spark))
    sample = rows.select(col(key).alias("_hot_key")).sample(
        fraction=HOT_KEY_SAMPLE, seed=0
    )
    counts = sample.groupBy("_hot_key").count()
    salt_count = ceil(
        bucket_count * col("count") / counts.agg(F.sum("count")).scalar()
    ).cast("int")
    hot_keys_df = counts.select("_hot_key", salt_count.alias("_slices")).where(
        col("_slices") > 1
    )
    # Collect once rather than recompute, because both sides of the join must see identical hot keys.
    hot_keys = [row.asDict() for row in hot_keys_df.collect()]
    log.info("Joining on %s by a shuffle, with %d hot keys salted.", key, len(hot_keys))
    return create_local_df(spark, hot_keys, hot_keys_df.schema) if hot_keys else None


def _salt_count() -> Column:
    return coalesce("_slices", lit(1))


def _with_salt(
    df: DataFrame, key: str, salt_counts: DataFrame, salt: Column
) -> DataFrame:
    joined = df.join(
        broadcast(salt_counts), col(key).eqNullSafe(col("_hot_key")), "left"
    )
    return joined.withColumn(SALT, salt).drop("_hot_key", "_slices")


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a ``_row_id`` that is unique even for duplicate rows and valid only within one query.

    Sorting each partition first keeps the IDs stable across task retries.
    """
    sort_cols = [
        col(name).cast("string") if "map<" in dtype else col(name)
        for name, dtype in rows.dtypes
    ]
    return rows.sortWithinPartitions(*sort_cols).withColumn(
        ROW_ID, monotonically_increasing_id()
    )


def aggregate_array_lookup(
    rows: DataFrame,
    entries: str,
    table: DataFrame,
    key: str,
    *,
    partitions: int | None = None,
    **aggregations: Column,
) -> DataFrame:
    """Replace the array column ``entries`` with aggregates over the rows of ``table`` that its elements match.

    All rows are kept, even with a null or empty array. Unmatched elements get null lookup columns. The other
    columns are repeated per element as grouping keys so the hash aggregate buffers only numbers; keep them narrow.
    An existing ``_row_id`` is used to identify rows and is preserved. ``partitions`` is passed to ``lookup_join``.
    """
    group_cols = [name for name in rows.columns if name not in (entries, ROW_ID)]
    rows_with_id = rows if ROW_ID in rows.columns else with_row_id(rows)
    exploded = rows_with_id.select(
        ROW_ID, *group_cols, explode_outer(entries).alias("_entry")
    )
    entry_keys = rows.select(explode_outer(entries).alias("_entry"))
    joined = lookup_join(
        exploded,
        table.withColumnRenamed(key, "_entry"),
        "_entry",
        skewed_like=entry_keys,
        partitions=partitions,
    )
    aggregated = joined.groupBy(ROW_ID, *group_cols).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return aggregated if ROW_ID in rows.columns else aggregated.drop(ROW_ID)


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Inner join on a key that is skewed on both sides, balancing partitions by output size.

    Each side's rows for a key are split into blocks, and each pair of blocks gets its own composite join key.
    """

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(count("*") / block_rows).alias(output_col))

    def partition_by_block(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        block_ids = {
            hash_col: pmod(xxhash64(*df.columns), hash_col),
            explode_col: explode(sequence(lit(0), col(explode_col) - 1)),
        }
        # An explicit partition count prevents coalescing by AQE, which considers only the input size.
        return (
            lookup_join(df, block_counts, key, "inner")
            .withColumns(block_ids)
            .repartition(partitions, *join_cols)
        )

    join_cols = [key, "_left", "_right"]
    partitions = shuffle_partitions(left.sparkSession)
    block_counts = ScratchTable(
        count_blocks(left, "_left").join(count_blocks(right, "_right"), key)
    )
    pairs = partition_by_block(left, "_left", "_right").join(
        partition_by_block(right, "_right", "_left").hint("merge"), join_cols
    )
    return pairs.drop("_left", "_right")
