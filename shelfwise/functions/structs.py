"""Helpers for building struct columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import struct


def record(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*[value.alias(name) for name, value in fields.items()])
