"""Directory and small JSON file utilities for any file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing
from itertools import islice
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

CHUNKS_PER_WRITE = 50_000


def locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    return locate(spark, path)[1].toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory, raising ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def fingerprint_input_files(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a DataFrame's input files without opening them."""
    files_df = df.sparkSession.read.format("binaryFile").load(
        sorted(map(unquote, df.inputFiles()))
    )
    return str(
        tuple(
            files_df.selectExpr(
                "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()
        )
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries in a directory."""
    fs, hadoop_path = locate(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = locate(spark, path)
    stream = _without_checksums(fs).open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(
    spark: SparkSession, path: str, content: Any, *, replace: bool = False
) -> None:
    """Write JSON to a hidden temporary file and then rename it, so readers never see a partial write.

    An object too large for memory can be passed as an iterator of key-value pairs, even when nested in other objects.
    """
    fs, hadoop_path = locate(spark, path)
    fs = _without_checksums(fs)
    if not replace and fs.exists(hadoop_path):
        raise FileExistsError(path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    chunks = _iter_json_chunks(content)
    try:
        with closing(fs.create(temp_path)) as stream:
            while text := "".join(islice(chunks, CHUNKS_PER_WRITE)):
                stream.write(text.encode())
    except Exception:
        fs.delete(temp_path, False)
        raise
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    hadoop.FileContext.getFileContext(hadoop_path.toUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def _iter_json_chunks(content: Any, newline_indent: str = "\n") -> Iterator[str]:
    """Yield indented JSON text, one object member at a time."""
    if not isinstance(content, (dict, Iterator)):
        yield json.dumps(
            content, ensure_ascii=False, allow_nan=False, indent=2
        ).replace("\n", newline_indent)
        return
    prefix, member_indent = "{", f"{newline_indent}  "
    for key, value in content.items() if isinstance(content, dict) else content:
        key_text = key if isinstance(key, str) else json.dumps(key)
        yield f"{prefix}{member_indent}{json.dumps(key_text, ensure_ascii=False)}: "
        yield from _iter_json_chunks(value, member_indent)
        prefix = ","
    yield "{}" if prefix == "{" else f"{newline_indent}}}"


def _without_checksums(fs: Any) -> Any:
    """Bypass local checksum sidecar files, which would make a JSON file unreadable after a manual edit."""
    return fs.getRaw() if fs.getUri().getScheme() == "file" else fs
