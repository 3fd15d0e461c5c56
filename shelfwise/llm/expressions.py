"""Reusable row-level column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    floor,
    get,
    greatest,
    lit,
    log2,
    lpad,
    sequence,
    sha1,
    size,
    substring,
    transform,
    translate,
)

# The base-32 alphabets used by ``conv`` and RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide with the denominator clamped to at least 1, so 0 / 0 returns 0."""
    return numerator / greatest(denominator, lit(1))


def cumulative_sum(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in log2(n) passes."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        return transform(
            acc, lambda x, index: x + coalesce(get(acc, index - offset), lit(0))
        )

    def scan(initial: Column) -> Column:
        last_step = floor(log2(greatest(size(initial), lit(1))))
        return aggregate(sequence(lit(0), last_step), initial, add_shifted)

    return let(values, scan)


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest as uppercase Base32. Every ten hex digits map to eight Base32 characters."""

    def hex_to_base32(digest: Column) -> Column:
        groups = [
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        ]
        return translate(concat(*groups), CONV_DIGITS, BASE32_DIGITS)

    return let(sha1(data), hex_to_base32)
