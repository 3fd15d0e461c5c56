"""The cluster's shared directory, and the intermediate tables materialized there to truncate lineage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shelfwise.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[dict[str, SparkSession]] = ContextVar(
    "made_in_scope"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this library's subdirectory of the checkpoint directory shared by all executors.

    The setting is optional only in local mode, which falls back to the warehouse directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"{(checkpoint_dir or spark.conf.get('spark.sql.warehouse.dir')).rstrip('/')}/shelfwise"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when its ``scratch_scope`` or the application exits."""
    path = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = files.locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get({})[path] = spark
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's or decorated function's scratch directories on exit. Results must not depend on them."""
    scratch_dirs: dict[str, SparkSession] = {}
    token = _scoped_scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path, spark in scratch_dirs.items():
            _delete_scratch_folder(spark, path)


@dataclass
class CountedFrame:
    """A DataFrame with a known upper bound, ``row_count``, on its number of rows."""

    rows: DataFrame
    row_count: int

    def named(self, *column_names: str) -> CountedFrame:
        """Rename the columns, preserving the row count."""
        return CountedFrame(self.rows.toDF(*column_names), self.row_count)

    def select(self, *columns: Column | str) -> CountedFrame:
        """Select columns, preserving the row count."""
        return CountedFrame(self.rows.select(*columns), self.row_count)


class ScratchTable(CountedFrame):
    """A DataFrame materialized once in the shared directory.

    It survives executor loss, truncates lineage and gives Spark accurate size statistics for
    broadcast decisions. ``row_count`` and the aggregates in ``metrics`` are observed during the
    write, with no extra pass. In a loop, pass the previous table as ``replacing`` to delete it after the write.
    """

    def __init__(
        self, df: DataFrame, replacing: ScratchTable | None = None, **metrics: Column
    ):
        spark = df.sparkSession
        observation = Observation()
        aggregates = [
            metric.alias(name)
            for name, metric in {"row_count": count("*"), **metrics}.items()
        ]
        self._folder = create_scratch_folder(spark)
        self.path = f"{self._folder}/rows"
        df.observe(observation, *aggregates).write.parquet(self.path)
        self.metrics: dict = observation.get
        super().__init__(
            spark.read.schema(df.schema).parquet(self.path), self.metrics["row_count"]
        )
        if replacing:
            replacing.discard()

    def discard(self) -> None:
        """Delete the table's files now instead of at application exit."""
        _delete_scratch_folder(self.rows.sparkSession, self._folder)

    def outlive_scope(self) -> ScratchTable:
        """Exclude the table from cleanup by the ``scratch_scope`` it was created in."""
        _scoped_scratch_folders.get({}).pop(self._folder, None)
        return self


def _delete_scratch_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.locate(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
