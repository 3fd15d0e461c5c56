"""Split WARC files into records."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa

from shelfwise.llm.tasks.arrays import CHUNK_BYTES
from shelfwise.llm.tasks.file_systems import locate

GZIP_MAGIC = b"\x1f\x8b"
RECORD_END = b"\r\n\r\n"


def records_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the raw bytes of every ``record`` in each file's ``content``, decompressing gzip incrementally."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield from _iter_record_batches(pa.BufferReader(content.as_buffer()), path)


def records_at_uris(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream raw records from the file at each ``uri``, holding only a few in memory at a time."""
    for batch in batches:
        for uri in batch["uri"].to_pylist():
            file_system, path = locate(uri)
            with file_system.open_input_stream(path, compression=None) as file:
                yield from _iter_record_batches(file, uri)


def _iter_record_batches(file: pa.NativeFile, path: str) -> Iterator[pa.RecordBatch]:
    stream = io.BufferedReader(file, CHUNK_BYTES)
    buffer = []
    buffer_bytes = 0
    for record in _iter_records(
        gzip.open(stream) if stream.peek(2)[:2] == GZIP_MAGIC else stream, path
    ):
        buffer.append(record)
        if (buffer_bytes := buffer_bytes + len(record)) >= CHUNK_BYTES:
            yield pa.record_batch({"record": buffer})
            buffer, buffer_bytes = [], 0
    yield pa.record_batch({"record": pa.array(buffer, pa.binary())})


def _iter_records(stream: BinaryIO, path: str) -> Iterator[bytes]:
    while header := stream.readline():
        while (
            not header.endswith(RECORD_END)
            and header.startswith(b"WARC/")
            and (line := stream.readline())
        ):
            header += line
        if not (
            length_match := re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", header)
        ):
            raise ValueError(f"{path}: no WARC header at {header[:40]!r}")
        size = int(length_match[1]) + len(RECORD_END)
        if len(body := stream.read(size)) != size or not body.endswith(RECORD_END):
            raise ValueError(
                f"{path}: a record does not end where its Content-Length says."
            )
        yield header + body
