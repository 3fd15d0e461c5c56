"""Tests that lookup joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    rand,
    spark_partition_id,
    when,
)

from shelfwise.operators.joins import (
    ROW_ID,
    SALT,
    SaltedRows,
    aggregate_array_lookup,
    join_many_to_many,
    lookup_join,
    with_row_id,
)
from shelfwise.operators.ordering import with_totals_before
from shelfwise.sources.local import create_local_df
from tests.support import assert_same_rows, session_settings

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 5000)
    return spark.range(0, ROW_COUNT, 1, 16).select("id", key.alias("key"))


@pytest.fixture
def table(spark):
    return (
        spark.range(8000)
        .select(when(col("id") > 0, col("id") % 4000), "id")
        .toDF("key", "value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, table, without_broadcast, how):
    salted = lookup_join(skewed, table, "key", how)
    plain = skewed.join(table, "key", how)
    assert salted.columns == plain.columns
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, skewed, table, without_broadcast
):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined = lookup_join(skewed, table.where("value < 4000"), "key")
        max_partition_rows = (
            joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
    assert max_partition_rows < ROW_COUNT / 7


def test_uniform_keys_are_not_salted(spark):
    assert SALT not in SaltedRows.of(spark.range(ROW_COUNT), "id").rows.columns


def test_lookup_join_rejects_full_outer_join(skewed, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, table, "key", "full")


def test_row_ids_are_independent_of_order_within_partitions(spark):
    input_df = spark.range(0, 100, 1, 4).select(
        create_map(lit("k"), "id").alias("tags"), "id"
    )
    ids = [
        with_row_id(df).select("id", ROW_ID).collect()
        for df in (input_df, input_df.sortWithinPartitions(rand()))
    ]
    assert_same_rows(*ids)
    assert len({row[ROW_ID] for row in ids[0]}) == 100


def test_aggregate_array_lookup_preserves_all_rows_and_duplicates(spark):
    arrays = [["a", "a", "b", "z", None], ["a", "a", "b", "z", None], [], None]
    df = create_local_df(
        spark,
        [{"name": None, "ids": ids} for ids in arrays],
        "name string, ids array<string>",
    )
    lookup_df = create_local_df(
        spark,
        [{"id": "a", "n": 1}, {"id": "b", "n": 10}, {"n": 100}],
        "id string, n int",
    )
    result = aggregate_array_lookup(df, "ids", lookup_df, "id", total=F.sum("n"))
    assert_same_rows(
        result.collect(), [(None, 12), (None, 12), (None, None), (None, None)]
    )


def test_large_lookup_table_is_not_broadcast_despite_small_file_size(
    spark, skewed, tmp_path
):
    def is_broadcast(lookup_df):
        joined = lookup_join(skewed.select("id"), lookup_df, "id")
        return "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()

    spark.range(1_500_000).write.parquet(f"{tmp_path}/ids", compression="zstd")
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 3_000_000
    ids = spark.read.parquet(f"{tmp_path}/ids")
    assert is_broadcast(ids.where("id < 1000")) and not is_broadcast(ids)


def test_many_to_many_join_balances_output_when_both_sides_are_skewed(spark):
    def make_skewed_df(name):
        return (
            spark.range(1000)
            .select(when(col("id") < 900, 0).otherwise(col("id")), "id")
            .toDF("key", name)
        )

    pairs = join_many_to_many(
        make_skewed_df("left"), make_skewed_df("right"), "key", block_rows=50
    )
    row_counts = [
        row[1] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        pairs.distinct().count() == sum(row_counts) == 900 * 900 + 100
        and max(row_counts) < sum(row_counts) / 5
    )


def test_running_totals_match_window_sum_when_hot_key_spans_partitions(spark, skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        running_totals = with_totals_before(
            skewed, ["id"], ["key"], earlier=col("id")
        ).rows
    comparison = running_totals.withColumn(
        "plain", coalesce(F.sum("id").over(window), lit(0))
    )
    assert (
        comparison.where("earlier = plain").count()
        == running_totals.count()
        == ROW_COUNT
    )
