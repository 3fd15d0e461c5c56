"""Running totals over sorted rows, without collecting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_set,
    get,
    lag,
    last,
    lit,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from shelfwise.functions.numbers import zero_if_null, total
from shelfwise.functions.structs import record
from shelfwise.operators.joins import SALT, estimate_partition_count
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import CountedFrame, ScratchTable

# Sampled rows per period of a key's timeline, and target periods per task. These only affect load balancing.
SAMPLES_PER_PERIOD = 25
PERIODS_PER_TASK = 4


def with_totals_before(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    **amounts: Column,
) -> ScratchTable:
    """Add the sum of each amount over the preceding rows with the same keys. ``order_by`` must be unique per group.

    The rows are range-partitioned and each partition is summed separately. Only the last group of a partition
    can continue into the next, so the offsets carried between them need just one row per shuffle partition.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries come from a sample, so materialize the partitions before reading them twice.
    materialized = ScratchTable(partitioned_df)
    keyed_df = materialized.rows.withColumn("_group", struct(*keys) if keys else lit(0))
    sums_struct = record(**{name: total(amount) for name, amount in amounts.items()})
    sums_df = keyed_df.groupBy("_range", "_group").agg(sums_struct.alias("_sums"))
    last_groups_df = (
        sums_df.groupBy("_range")
        .agg(F.max(struct("_group", "_sums")).alias("tail"))
        .select("_range", "tail.*")
    )

    offsets, prev_group, running_sums = [], None, {}
    for partition_id, group, group_sums in sorted(
        last_groups_df.collect(), key=lambda row: row[0]
    ):
        if running_sums:
            offsets.append(
                {
                    "_range": partition_id,
                    "_group": prev_group.asDict() if keys else 0,
                    "_sums": running_sums,
                }
            )
        prev_sums = running_sums if group == prev_group else {}
        prev_group = group
        running_sums = {
            name: prev_sums.get(name, 0) + group_sums[name] for name in amounts
        }

    window = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = broadcast(
        create_local_df(df.sparkSession, offsets, last_groups_df.schema)
    )
    totals = {
        name: zero_if_null(F.sum(a).over(window)) + zero_if_null(col("_sums")[name])
        for name, a in amounts.items()
    }
    totals_df = keyed_df.join(offsets_df, ["_range", "_group"], "left").withColumns(
        totals
    )
    return ScratchTable(
        totals_df.drop("_range", "_group", "_sums"), replacing=materialized
    )


@dataclass(frozen=True)
class Timeline:
    """Running totals by ``key`` in a single shuffle of the rows. ``time`` must be non-null but may have ties.

    ``cuts`` holds the time boundaries that split each hot key into periods, a few per partition in total.
    Each period is summed separately, then offset by the totals of the preceding periods.
    """

    rows: DataFrame
    key: str
    time: str
    cuts: ScratchTable
    partitions: int

    @classmethod
    def of(cls, table: CountedFrame, key: str, time_col: str) -> Timeline:
        """Build a timeline with period boundaries chosen from a sample of the table."""
        partitions = estimate_partition_count(table.rows.sparkSession, table.row_count)
        fraction = min(
            1.0,
            partitions
            * PERIODS_PER_TASK
            * SAMPLES_PER_PERIOD
            / max(table.row_count, 1),
        )
        sample_df = (
            table.rows.select(key, time_col)
            .where(col(key).isNotNull())
            .sample(fraction=fraction, seed=0)
        )
        numbered_df = sample_df.withColumn(
            "_place", row_number().over(Window.partitionBy(key).orderBy(time_col))
        )
        boundary_rows_df = numbered_df.where(col("_place") % SAMPLES_PER_PERIOD == 0)
        boundaries_df = boundary_rows_df.groupBy(key).agg(
            sort_array(collect_set(time_col)).alias("_cuts")
        )
        return cls(
            table.rows,
            key,
            time_col,
            ScratchTable(boundaries_df, most=zero_if_null(F.max(size("_cuts")))),
            partitions,
        )

    def with_totals_before(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add the sum of each amount over the strictly earlier rows with the same key. Null keys get 0.

        ``df`` must be the timeline's table, optionally with extra columns. It is evaluated only once.
        """
        by_period = self._with_period(self.rows, "inner").groupBy(self.key, "_period")
        period_sums_df = by_period.agg(
            *[F.sum(amount).alias(name) for name, amount in amounts.items()]
        )
        period_window = (
            Window.partitionBy(self.key)
            .orderBy("_period")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_struct = record(
            **{name: F.sum(name).over(period_window) for name in amounts}
        )
        offsets_df = period_sums_df.select(
            self.key, "_period", offsets_struct.alias("_carried")
        )

        # Rows with a null key or in a single-timestamp period are independent, so they can be salted across tasks.
        can_salt = col(self.key).isNull() | (col("_period") % 2 == 1)
        salted_df = self._with_period(df, "left").withColumn(
            SALT, when(can_salt, spark_partition_id())
        )
        partition_cols = [self.key, "_period", SALT]
        window = Window.partitionBy(*partition_cols).orderBy(self.time)
        exclusive_window, inclusive_window = (
            window.rowsBetween(Window.unboundedPreceding, end)
            for end in (-1, Window.currentRow)
        )
        # Compute the sums on the first row of each timestamp, then forward-fill them to the tied rows.
        is_first = ~lag(self.time).over(window).eqNullSafe(col(self.time))
        first_row_sums = {
            name: when(is_first, F.sum(amount).over(exclusive_window))
            for name, amount in amounts.items()
        }
        filled_sums = {
            name: when(
                col(self.key).isNotNull(), last(name, True).over(inclusive_window)
            )
            for name in amounts
        }
        return (
            salted_df.repartition(self.partitions, *partition_cols)
            .withColumns(first_row_sums)
            .withColumns(filled_sums)
            .join(broadcast(offsets_df), [self.key, "_period"], "left")
            .withColumns(
                {
                    name: zero_if_null(name) + zero_if_null(col("_carried")[name])
                    for name in amounts
                }
            )
            .select(*df.columns, *amounts)
        )

    def _with_period(self, df: DataFrame, how: str) -> DataFrame:
        """Add ``_period`` by binary search over the key's boundaries. Each boundary time is its own odd-numbered period."""

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) < time, index + step
            ).otherwise(index)

        boundaries = col("_cuts")
        time = col(self.time)
        steps = lit(
            [
                1 << bit
                for bit in reversed(range(self.cuts.metrics["most"].bit_length() or 1))
            ]
        )
        boundary_index = when(boundaries.isNull(), 0).otherwise(
            aggregate(steps, lit(0), advance)
        )
        indexed_df = df.join(broadcast(self.cuts.rows), self.key, how).withColumn(
            "_passed", boundary_index
        )
        on_boundary = get(boundaries, col("_passed")).eqNullSafe(time).cast("int")
        return indexed_df.withColumn("_period", 2 * col("_passed") + on_boundary).drop(
            "_cuts", "_passed"
        )
