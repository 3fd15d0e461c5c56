"""Streaming sinks for append-only tables and running aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfwise.sources.local import create_local_df
from shelfwise.sources.stored import Batch, KeyedTable

Transform = Callable[[DataFrame], DataFrame]

# Number of versions of the running totals (one per micro-batch) kept readable before their files are deleted.
RETAINED_VERSIONS = 10


def append_rows(
    stream: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> DataFrame:
    """Append the stream's rows to a Parquet table, and return the full table.

    The file sink logs the files of each committed micro-batch, and reads from the table root see only those files.
    """
    writer = (
        stream.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", f"{path}/table")
    )
    _run_streaming_query(writer, path, every)
    return stream.sparkSession.read.schema(stream.schema).parquet(f"{path}/table")


def upsert_totals(
    stream: DataFrame,
    path: str,
    aggregate: Transform,
    merge: Transform,
    after_batch: Callable[[DataFrame], object] | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each micro-batch's totals into a ``KeyedTable``, and return the current totals.

    All state is stored in the table, so it can far exceed executor memory, and each micro-batch
    writes only the keys it changes. The batch ID is committed atomically with its totals, so a
    micro-batch replayed after a restart is not double-counted. ``after_batch`` is called with the
    current totals at least once per micro-batch.
    """
    spark = stream.sparkSession
    table = KeyedTable(spark, path, merge)

    def upsert_batch(df: DataFrame, batch: Batch | None) -> None:
        table.upsert(aggregate(df), batch)
        table.free_replaced(RETAINED_VERSIONS)
        if after_batch:
            after_batch(table.read())

    _run_streaming_query(
        stream.writeStream.foreachBatch(
            lambda df, batch_id: upsert_batch(df, Batch("stream", batch_id))
        ),
        path,
        every,
    )
    if not table.exists():
        upsert_batch(create_local_df(spark, [], stream.schema), None)
    return table.read()


def _run_streaming_query(
    writer: DataStreamWriter, path: str, every: str | None
) -> None:
    """Process the available data and return, or run until stopped given a trigger interval such as ``'1 minute'``.

    The checkpoint is stored inside the table directory, so the two are deleted together.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{path}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
