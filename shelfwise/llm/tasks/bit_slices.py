"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 comparisons at a time.

Fingerprints are transposed into *blocks* of 64: word ``planes[bit, block]`` holds that bit of each
fingerprint in the block, one per *lane*. Comparing a query with a block takes one XOR per bit plane, and
the 64 distances accumulate in bit-sliced counters, with one word per binary digit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfwise.llm.tasks.arrays import positions_within_segments, iter_chunk_slices

LANES = 64
ALL_LANES = np.uint64(2**64 - 1)
PLANES_BETWEEN_CHECKS = 8
COMPARISONS_PER_CHUNK = 1 << 14


def find_edges_within_buckets(bucket_table: pa.Table, radius: int) -> pa.Table:
    """Return edges connecting all fingerprints that share a ``bucket`` and are within the Hamming radius.

    The edges form a forest, so there are fewer edges than fingerprints regardless of how many pairs match.
    """
    sorted_table = bucket_table.sort_by("bucket")
    buckets = sorted_table["bucket"].to_numpy()
    fingerprints = sorted_table["fingerprint"].to_numpy()
    left, right = find_pairs_within_radius(
        fingerprints, np.searchsorted(buckets, buckets, side="right"), radius
    )
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = _find_component_roots(len(nodes), node_indices[left], node_indices[right])
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"source": nodes[roots[has_parent]], "target": nodes[has_parent]})


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, zero-padding the unused lanes of the last block."""
    padded = np.pad(fingerprints.astype("<i8"), (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.packbits(bits.T.ravel(), bitorder="little").view("<u8").reshape(64, -1)


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = to_bit_planes(fingerprints)
    positions = np.arange(len(ends))
    chunks = iter_chunk_slices((ends - positions) // LANES + 1, COMPARISONS_PER_CHUNK)
    lefts, rights = zip(
        *(
            _search_chunk(fingerprints, planes, positions[chunk], ends, radius)
            for chunk in chunks
        )
    )
    return np.concatenate(lefts), np.concatenate(rights)


def _search_chunk(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    positions: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    queries, blocks, active = _build_comparisons(positions, ends)
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    digits = max(radius.bit_length(), 1)
    bias = (1 << digits) - 1 - radius
    counters = [
        np.full(len(active), ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(digits)
    ]
    for first_plane in range(0, 64, PLANES_BETWEEN_CHECKS):
        query_fingerprints = fingerprints[queries]
        for bit in range(first_plane, first_plane + PLANES_BETWEEN_CHECKS, 2):
            diffs = [
                planes[plane][blocks] ^ _broadcast_bit(query_fingerprints, plane)
                for plane in (bit, bit + 1)
            ]
            active &= ~_carry_save_add(counters, *diffs)
        # Prune a block once all of its lanes exceed the radius.
        remaining = np.flatnonzero(active)
        queries, blocks, active, *counters = (
            column[remaining] for column in (queries, blocks, active, *counters)
        )
    rows, lanes = np.nonzero(
        np.unpackbits(active.astype("<u8").view(np.uint8), bitorder="little").reshape(
            -1, LANES
        )
    )
    return queries[rows], blocks[rows] * LANES + lanes


def _build_comparisons(
    positions: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each query with every block that contains its candidates, along with a mask of their lanes."""
    first, last = positions + 1, ends[positions] - 1
    block_counts = np.where(first <= last, last // LANES - first // LANES + 1, 0)
    queries = np.repeat(positions, block_counts)
    blocks = (queries + 1) // LANES + positions_within_segments(block_counts)
    skip_low = np.maximum(queries + 1 - blocks * LANES, 0).astype(np.uint64)
    skip_high = np.maximum((blocks + 1) * LANES - ends[queries], 0).astype(np.uint64)
    return queries, blocks, (ALL_LANES << skip_low) & (ALL_LANES >> skip_high)


def _broadcast_bit(fingerprints: np.ndarray, bit: int) -> np.ndarray:
    return (-((fingerprints >> bit) & 1)).view(np.uint64)


def _carry_save_add(
    counters: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add two bits to every lane with a carry-save adder, and return a mask of the lanes that overflow."""
    partial_sum = left ^ right
    carry = (left & right) | (partial_sum & counters[0])
    counters[0] ^= partial_sum
    for digit in range(1, len(counters)):
        counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
    return carry


def _find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node in its connected component, using union-find with path compression."""
    roots = np.arange(node_count)
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
