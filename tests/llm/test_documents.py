"""Tests for repartitioning documents read from a small number of files."""

from pyspark.sql.functions import spark_partition_id

from shelfwise.llm.documents import DOCUMENTS, ensure_parallelism
from tests.support import assert_same_rows, session_settings


def test_repartitions_single_small_file_across_cores(spark, sample_dir):
    docs = DOCUMENTS.read(spark, sample_dir, "doc_id", "text")
    repartitioned_rows = (
        ensure_parallelism(docs).withColumn("task", spark_partition_id()).collect()
    )
    assert (
        len({row.task for row in repartitioned_rows})
        >= spark.sparkContext.defaultParallelism / 2
    )
    assert_same_rows([row[:2] for row in repartitioned_rows], docs.collect())


def test_skips_shuffle_when_input_has_a_split_per_core(spark, sample_dir):
    docs = DOCUMENTS.read(spark, sample_dir, "doc_id", "text")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert ensure_parallelism(docs) is docs
