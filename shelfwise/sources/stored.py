"""Versioned outputs with atomic commits on plain Parquet directories.

Each change is written to a new directory, a *segment*, and then committed by a small, numbered JSON manifest
that lists the active segments. An interrupted job commits nothing, readers of an earlier version are
unaffected, and data is deleted only on request. Each output supports one writer at a time.
"""

from __future__ import annotations

import bisect
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.sources import files

log = logging.getLogger(__name__)

PART = "part"
ROWS = "rows"


class Batch(NamedTuple):
    """An idempotency key for a write. Batch numbers must be strictly increasing per source."""

    source: str
    number: int = 0


class VersionedOutput:
    """Base class for outputs stored as segments and manifests."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own_segments: set[str] = set()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._has_version(1)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions and interrupted jobs, safe to delete while no job runs."""
        active = self._note()["segments"]
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if re.fullmatch("[0-9a-f]{32}", name) and name not in active
        ]

    def free_replaced(self, keep_versions: int = 2) -> None:
        """Delete segments written by this instance that no retained version references."""
        latest_version, _ = self._latest()
        retained_versions = range(
            max(latest_version - max(keep_versions, 1), 0) + 1, latest_version + 1
        )
        manifests = [
            files.read_json(self.spark, self._note_file(version))
            for version in retained_versions
        ]
        referenced_segments = {
            segment for manifest in manifests for segment in manifest["segments"]
        }
        for segment in self._own_segments - referenced_segments:
            fs, hadoop_path = files.locate(self.spark, f"{self.path}/{segment}")
            fs.delete(hadoop_path, True)
        self._own_segments &= referenced_segments

    def _new_segment(self) -> str:
        segment = uuid.uuid4().hex
        self._own_segments.add(segment)
        return segment

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest, using binary search since streams create many versions."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        version = bisect.bisect_left(
            range(1, upper_bound), True, key=lambda v: not self._has_version(v)
        )
        return version, (
            files.read_json(self.spark, self._note_file(version)) if version else {}
        )

    def _note(self) -> dict:
        version, manifest = self._latest()
        if not version:
            raise FileNotFoundError(f"Nothing has been saved at {self.path}")
        return manifest

    def _publish(self, manifest: dict, after: int | None = None) -> None:
        """Commit a new version. If ``after`` is set, fail if another writer has committed since that version."""
        version = self._latest()[0] if after is None else after
        files.write_json(self.spark, self._note_file(version + 1), manifest)
        log.info("Published version %d of %s.", version + 1, self.path)

    def _has_version(self, version: int) -> bool:
        return files.exists(self.spark, self._note_file(version))

    def _note_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"


class StoredModel(VersionedOutput):
    """A versioned directory of related artifacts, such as a model and its encodings."""

    @contextmanager
    def replace(self) -> Iterator[str]:
        """Yield a new directory path to write to, and commit it if the block exits without an error."""
        segment = self._new_segment()
        yield f"{self.path}/{segment}"
        self._publish({"segments": [segment]})

    def folder(self) -> str:
        """Return the directory of the latest committed version."""
        return f"{self.path}/{self._note()['segments'][0]}"


class _SegmentedTable(VersionedOutput):
    """A Parquet table in ``<segment>/part=<name>``. Its manifest lists the ``segments`` and each part's schema."""

    def _write(self, parts: Mapping[str, DataFrame]) -> dict:
        """Write a new segment and return a manifest that references only that segment."""
        segment = self._new_segment()
        for part, df in parts.items():
            df.write.parquet(f"{self.path}/{segment}/{PART}={part}")
        return _build_segment_manifest(segment, parts)

    def _read(self, manifest: dict, part: str) -> DataFrame:
        part_dirs = [
            f"{self.path}/{segment}/{PART}={part}" for segment in manifest["segments"]
        ]
        reader = self.spark.read.schema(StructType.fromJson(manifest["schemas"][part]))
        return reader.parquet(
            *[part_dir for part_dir in part_dirs if files.exists(self.spark, part_dir)]
        )


def _build_segment_manifest(segment: str, parts: Mapping[str, DataFrame]) -> dict:
    return {
        "segments": [segment],
        "schemas": {part: df.schema.jsonValue() for part, df in parts.items()},
    }


class StoredTable(_SegmentedTable):
    """A Parquet table that is overwritten atomically, together with any side tables such as a quarantine."""

    def read(self, part: str = ROWS) -> DataFrame:
        """Read the latest version of the table or one of its side tables."""
        return self._read(self._note(), part)

    def origin(self) -> str | None:
        """Return the provenance recorded with the latest version, if any."""
        return self._latest()[1].get("origin")

    def replace(
        self,
        rows: DataFrame,
        expected_rows: int | None = None,
        origin: str | None = None,
        **side_tables: DataFrame,
    ) -> DataFrame:
        """Overwrite the table and its side tables, and return the main table read back from storage.

        If the row count differs from ``expected_rows``, keep the previous version and raise ``ValueError``.
        """
        manifest = self._write({ROWS: rows, **side_tables})
        written_df = self._read(manifest, ROWS)
        if (
            expected_rows is not None
            and (actual_rows := written_df.count()) != expected_rows
        ):
            raise ValueError(
                f"{self.path} would have {actual_rows} rows instead of {expected_rows}."
            )
        self._publish(manifest | {"origin": origin})
        return written_df

    def replace_routed(
        self, routed_df: DataFrame, columns: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Overwrite the table and its side tables in a single write, partitioned by the ``part`` column.

        ``columns`` maps each part to its column names. Returns the first part, read back from storage.
        """
        segment = self._new_segment()
        routed_df.write.partitionBy(PART).parquet(f"{self.path}/{segment}")
        manifest = _build_segment_manifest(
            segment, {part: routed_df.select(*names) for part, names in columns.items()}
        )
        self._publish(manifest)
        return self._read(manifest, next(iter(columns)))


class KeyedTable(_SegmentedTable):
    """A merge-on-read table with one current row per key, supporting upserts without a full rewrite.

    ``merge`` reduces any rows with the table's schema to one per key. An upsert writes the changed
    keys as a new segment, and reads merge the segments. Whenever ``fan_in`` segments share a level,
    they are compacted into one segment at the next level, which keeps write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        super().__init__(spark, path)
        self.merge = merge
        self.fan_in = fan_in

    def read(self, part: str = ROWS) -> DataFrame:
        """Read the current row for each key, or all rows of a side table."""
        return self._read(self._note(), part)

    def last_batch(self, source: str) -> int:
        """Return the last committed batch number for the source."""
        return self._note()["batches"][source]

    def upsert(
        self,
        updates_df: DataFrame,
        batch: Batch | None = None,
        **side_tables: DataFrame,
    ) -> None:
        """Upsert one row per changed key and append to the side tables, skipping already committed batches."""
        version, manifest = self._latest()
        batches = manifest.get("batches", {})
        if batch:
            if batches.get(batch.source, -1) >= batch.number:
                log.info("Skipping %s, which %s already holds.", batch, self.path)
                return
            batches[batch.source] = batch.number

        delta = self._write({ROWS: updates_df, **side_tables})
        segments = manifest.get("segments", []) + delta["segments"]
        levels = manifest.get("levels", []) + [0]
        tail = slice(-self.fan_in, None)
        while levels[tail] == [levels[-1]] * self.fan_in:
            to_merge = delta | {"segments": segments[tail]}
            segments[tail] = self._write(
                {part: self._read(to_merge, part) for part in to_merge["schemas"]}
            )["segments"]
            levels[tail] = [levels[-1] + 1]
        self._publish(
            delta | {"segments": segments, "levels": levels, "batches": batches},
            after=version,
        )

    def compact(self) -> str:
        """Compact all segments into one, and return a plain Parquet directory with the current row for each key."""
        version, manifest = self._latest()
        if len(self._note()["segments"]) > 1:
            compacted = self._write(
                {part: self._read(manifest, part) for part in manifest["schemas"]}
            )
            manifest |= {
                "segments": compacted["segments"],
                "levels": [max(manifest["levels"]) + 1],
            }
            self._publish(manifest, after=version)
        return f"{self.path}/{manifest['segments'][0]}/{PART}={ROWS}"

    def _read(self, manifest: dict, part: str) -> DataFrame:
        df = super()._read(manifest, part)
        return self.merge(df) if part == ROWS and len(manifest["segments"]) > 1 else df
