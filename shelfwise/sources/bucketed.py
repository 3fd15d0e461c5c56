"""Read and write bucketed Parquet datasets, which avoid a shuffle when joined on the bucket key.

Spark tracks bucketing metadata only through catalog tables. Each function registers a temporary external
table and drops it afterwards, leaving the files in place and the catalog unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import files


def write_bucketed(df: DataFrame, path: str, bucket_key: str, num_buckets: int) -> None:
    """Write bucketed Parquet to a new directory. Each task writes one file per bucket it has rows for."""
    spark = df.sparkSession
    writer = df.write.format("parquet").options(
        path=files.qualify_path(spark, path), compression="zstd"
    )
    with _temporary_table(spark) as table_name:
        writer.bucketBy(num_buckets, bucket_key).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed Parquet directory. The bucket key and count must match those used to write it."""
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    storage_clause = (
        f"CLUSTERED BY ({bucket_key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
    )
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {storage_clause}"
        )
        return spark.table(table_name).select("*")


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"shelfwise_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
