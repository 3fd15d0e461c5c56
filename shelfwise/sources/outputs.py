"""A job's output directory, which stores its reports, tables and models by name."""

from __future__ import annotations

import hashlib
import logging
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources import files
from shelfwise.sources.local import create_local_df
from shelfwise.sources.stored import StoredModel, StoredTable
from shelfwise.sources.workspace import get_shared_folder

log = logging.getLogger(__name__)

# Guards against passing a full table as a report. Job reports have a small, fixed number of rows.
MAX_REPORT_ROWS = 1_000_000


def only_row(rows: list[dict]) -> dict:
    """Return a report's single row, so its columns become the JSON document's fields."""
    (row,) = rows
    return row


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory. Defaults to a location under the shared directory."""

    spark: SparkSession
    root: str

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> OutputFolder:
        """Return the directory for outputs that a rerun overwrites. The default is stable per input directory."""
        path_hash = hashlib.sha256(str(data_dir).encode()).hexdigest()[:16]
        return cls(
            spark, str(output_dir or f"{get_shared_folder(spark)}/output-{path_hash}")
        )

    @classmethod
    def resumable(cls, spark: SparkSession, output_dir: str | None) -> OutputFolder:
        """Return the directory for resumable outputs. Resuming requires ``output_dir``; the default is always new."""
        return cls(
            spark,
            str(output_dir or f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"),
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which need not exist yet."""
        return StoredTable(self.spark, self.path(name))

    def model(self, name: str) -> StoredModel:
        """Return a handle to the named model, which need not exist yet."""
        return StoredModel(self.spark, self.path(name))

    def save_report(
        self,
        name: str,
        df: DataFrame,
        formatter: Callable[[list[dict]], dict] = only_row,
    ) -> DataFrame:
        """Compute a report once, write or overwrite ``<name>.json``, and return its rows as a local DataFrame.

        ``formatter`` converts the rows to a single JSON document. Null fields are preserved, and the
        write is atomic.
        """
        rows = [row.asDict(recursive=True) for row in df.take(MAX_REPORT_ROWS + 1)]
        if len(rows) > MAX_REPORT_ROWS:
            raise ValueError(
                f"{name} has over {MAX_REPORT_ROWS} rows. Save it as a table instead."
            )
        self.save_document(name, formatter(rows))
        return create_local_df(self.spark, rows, df.schema)

    def save_document(self, name: str, document: dict) -> None:
        """Write or overwrite ``<name>.json``. Large nested objects can be passed as iterators of key-value pairs."""
        files.write_json(
            self.spark,
            self.path(f"{name}.json"),
            _replace_non_finite(document),
            replace=True,
        )
        log.info("Saved the report %s in %s.", name, self.root)

    def load_report(self, name: str) -> dict | None:
        """Load a saved report, or return ``None`` if it is missing or malformed (e.g. truncated)."""
        path = self.path(f"{name}.json")
        try:
            return (
                files.read_json(self.spark, path)
                if files.exists(self.spark, path)
                else None
            )
        except ValueError:
            return None


def _replace_non_finite(value: Any) -> Any:
    """Recursively replace NaN and infinite values, which JSON cannot represent, with ``None``."""
    if isinstance(value, dict):
        return {key: _replace_non_finite(item) for key, item in value.items()}
    if isinstance(value, Iterator):
        return ((key, _replace_non_finite(item)) for key, item in value)
    if isinstance(value, (list, tuple)):
        return [_replace_non_finite(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
