"""Access to cluster file systems from Python tasks."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI (HDFS, S3, GCS or a shared mount) to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
