"""Read and write the files of a token store.

A *shard* contains only little-endian token ids. An *index part* contains the displacements of a minimal
perfect hash function, followed by one ``INDEX_ENTRY_DTYPE`` record per slot. Each task attempt writes to a
unique file name, and only the files listed in Spark's committed output become part of the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from xxhash import xxh64_intdigest

from shelfwise.llm.tasks.arrays import (
    binary_array,
    lengths_to_offsets,
    iter_run_slices,
    iter_chunk_slices,
    iter_text_chunks,
)
from shelfwise.llm.tasks.file_systems import locate
from shelfwise.llm.tasks.perfect_hash import (
    DISPLACEMENT_DTYPE,
    find_displacements,
    group_count,
    compute_groups,
    compute_slots,
)

INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)
LOCATION_FIELDS = ("shard", "offset", "n_tokens")

# Matches the seed of Spark's ``xxhash64``.
HASH_SEED = 42


@dataclass
class SharedFolder:
    """A folder that Arrow can open from any machine: on HDFS, S3, GCS or a shared mount."""

    uri: str

    @cached_property
    def _located(self) -> tuple[FileSystem, str]:
        return locate(self.uri)

    def create(self, name: str) -> pa.NativeFile:
        file_system, path = self._located
        return file_system.open_output_stream(f"{path}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        file_system, path = self._located
        return file_system.open_input_file(f"{path}/{name}")


def write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: SharedFolder,
    encoder: Broadcast,
    end_id: int | None,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Tokenize this task's documents into one shard file, yielding a row with each document's location."""
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    output = None
    name = f"shards/{shard:07d}-{uuid.uuid4().hex}.bin"
    with ExitStack() as stack:
        for batch in iter_text_chunks(batches):
            ids, offsets = encoder.value.encode(batch["text"], end_id)
            output = output or stack.enter_context(folder.create(name))
            output.write(ids.astype(id_type))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(name, len(batch)),
                    "shard": np.full(len(batch), shard, np.int64),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            tokens_written += len(ids)


def write_index_part(keys: pa.Table, folder: SharedFolder) -> pa.Table:
    """Build and write the index for the distinct keys of one ``part``."""
    part = keys["part"][0].as_py()
    locators, fingerprints = _get_key_hashes(keys)
    displacements = find_displacements(locators, fingerprints)
    slots = compute_slots(
        locators,
        fingerprints,
        displacements[compute_groups(locators, len(keys))],
        len(keys),
    )
    entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = fingerprints
    for field in LOCATION_FIELDS:
        entries[field][slots] = keys[field].to_numpy()
    name = f"index/{part:07d}-{uuid.uuid4().hex}.mph"
    with folder.create(name) as output:
        output.write(displacements.tobytes())
        output.write(entries.tobytes())
    return pa.table({"part": [part], "file": [name], "keys": [len(keys)]})


@dataclass
class TokenReader:
    """Key-based reader for a token store. It needs no Spark session, so it can be passed to a data loader.

    ``shards`` maps each shard to its file name and global token offset. ``parts`` maps each index part to
    its file name and key count.
    """

    folder: SharedFolder
    id_type: str
    part_count: int
    shards: dict[int, tuple[str, int]]
    parts: dict[int, tuple[str, int]]

    def get(self, doc_id: int | str) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if missing. Takes at most three reads regardless of store size."""
        key = str(doc_id).encode()
        locator = xxh64_intdigest(key, HASH_SEED)
        locators, fingerprints = np.array(
            [[locator], [xxh64_intdigest(key, locator)]], np.uint64
        )
        if (part := (locator >> 1) % self.part_count) not in self.parts:
            return None
        name, key_count = self.parts[part]
        with self.folder.open(name) as index:
            displacement = _read(
                index, DISPLACEMENT_DTYPE, compute_groups(locators, key_count)[0], 1
            )
            (slot,) = compute_slots(locators, fingerprints, displacement, key_count)
            (entry,) = _read(
                index, INDEX_ENTRY_DTYPE, slot, 1, skip=_entries_offset(key_count)
            )
        if entry["fingerprint"] != fingerprints[0]:
            return None
        with self.folder.open(self.shards[entry["shard"]][0]) as shard:
            return _read(
                shard, np.dtype(self.id_type), entry["offset"], entry["n_tokens"]
            )

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the locations of keys found in the store. Expects input sorted by ``part`` to read each part once."""
        loaded_part = displacements = entries = None
        for part, keys in _split_batches_by_column(batches, "part"):
            if part not in self.parts:
                continue
            name, key_count = self.parts[part]
            if part != loaded_part:
                with self.folder.open(name) as index:
                    displacements = _read(
                        index, DISPLACEMENT_DTYPE, 0, group_count(key_count)
                    )
                    entries, loaded_part = (
                        _read(
                            index,
                            INDEX_ENTRY_DTYPE,
                            0,
                            key_count,
                            skip=_entries_offset(key_count),
                        ),
                        part,
                    )
            locators, fingerprints = _get_key_hashes(keys)
            candidates = entries[
                compute_slots(
                    locators,
                    fingerprints,
                    displacements[compute_groups(locators, key_count)],
                    key_count,
                )
            ]
            locations = {
                field: candidates[field].astype(np.int64) for field in LOCATION_FIELDS
            }
            yield pa.record_batch({"doc_id": keys["doc_id"], **locations}).filter(
                candidates["fingerprint"] == fingerprints
            )

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the token ids at locations sorted in file order, coalescing adjacent documents into one read."""
        for shard, locations in _split_batches_by_column(batches, "shard"):
            name, shard_offset = self.shards[shard]
            with self.folder.open(name) as file:
                for chunk in iter_chunk_slices(4 * locations["n_tokens"].to_numpy()):
                    yield self._documents(file, locations[chunk], shard_offset)

    def _documents(
        self, file: pa.NativeFile, locations: pa.RecordBatch, shard_offset: int
    ) -> pa.RecordBatch:
        offsets = locations["offset"].to_numpy()
        lengths = locations["n_tokens"].to_numpy()
        bounds = lengths_to_offsets(lengths)
        id_type = np.dtype(self.id_type)
        contiguous_runs = iter_run_slices(offsets - bounds[:-1])
        id_arrays = [
            _read(file, id_type, offsets[run.start], lengths[run].sum())
            for run in contiguous_runs
        ]
        ids = binary_array(np.concatenate(id_arrays, dtype="<u4"), bounds)
        starts = shard_offset + offsets
        return pa.record_batch(
            {
                "doc_id": locations["doc_id"],
                "start": starts,
                "n_tokens": lengths,
                "ids": ids,
            }
        )


def _get_key_hashes(keys: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return keys["locator"].to_numpy().view(np.uint64), keys[
        "fingerprint"
    ].to_numpy().view(np.uint64)


def _entries_offset(key_count: int) -> int:
    return group_count(key_count) * DISPLACEMENT_DTYPE.itemsize


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    """Read ``count`` items at index ``start``, after ``skip`` bytes. Raise ``ValueError`` if the file is truncated."""
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize),
        dtype,
        int(count),
    )


def _split_batches_by_column(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = batch[column].to_numpy()
        for run in iter_run_slices(values):
            yield int(values[run.start]), batch[run]
