"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket covers all hashes that start with its prefix. Its id is a leading 1 bit followed by that prefix: bucket
1 covers the whole hash space, and bucket ``b`` splits into ``2b`` and ``2b + 1``. The directory has one slot
per prefix at its global depth, and several slots point to the same bucket until that bucket is split.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, shiftright, shiftrightunsigned

# Caps the directory, which is broadcast, at about a million slots. Buckets at this depth grow instead of splitting.
MAX_DEPTH = 20
ROOT_BUCKET = 1


def depth_of(bucket: int) -> int:
    """Return the bucket's local depth, i.e. its prefix length in bits."""
    return bucket.bit_length() - 1


def hash_range_id(key: Column, depth: int) -> Column:
    """Return the id of the range at ``depth`` that contains the 64-bit hash ``key``."""
    leaf_id = shiftrightunsigned(key, 64 - MAX_DEPTH) + (1 << MAX_DEPTH)
    return shiftright(leaf_id, MAX_DEPTH - depth).cast("int")


def bucket_range_start(bucket: Column) -> Column:
    """Return the start of the bucket's range as a fraction of the hash space."""
    return bucket / F.pow(lit(2), length(F.bin(bucket)) - 1) - 1


@dataclass(frozen=True)
class HashDirectory:
    """Mapping from directory slots to buckets, in hash order."""

    buckets: tuple[int, ...] = (ROOT_BUCKET,)

    @property
    def depth(self) -> int:
        return depth_of(len(self.buckets))

    @property
    def slots(self) -> dict[int, int]:
        """The bucket for each slot, keyed by the slot's hash range id."""
        return dict(enumerate(self.buckets, len(self.buckets)))

    def split(self, overfull: Collection[int]) -> HashDirectory:
        """Split the ``overfull`` buckets, repeating for children also listed, and double the directory as needed."""
        directory = self
        while to_split := {
            bucket
            for bucket in directory.buckets
            if bucket in overfull and depth_of(bucket) < MAX_DEPTH
        }:
            if directory.depth == max(map(depth_of, to_split)):
                directory = HashDirectory(
                    tuple(bucket for bucket in directory.buckets for _ in range(2))
                )
            max_shift = directory.depth - 1
            new_buckets = (
                slot >> (max_shift - depth_of(old)) if old in to_split else old
                for slot, old in directory.slots.items()
            )
            directory = HashDirectory(tuple(new_buckets))
        return directory
