"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Each key is represented by two independent 64-bit hashes, its *locator* and its *fingerprint*. The locator
assigns the key to a small group, and the group's *displacement* determines how its keys hash to slots.
There are exactly as many slots as keys.
"""

from __future__ import annotations

from itertools import count

import numpy as np

KEYS_PER_GROUP = 2
DISPLACEMENT_DTYPE = np.dtype("<i4")


def group_count(key_count: int) -> int:
    return key_count // KEYS_PER_GROUP + 1


def compute_groups(locators: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's group, which is its index into the displacement table."""
    return (_mix64(locators) % np.uint64(group_count(key_count))).astype(np.int64)


def compute_slots(
    locators: np.ndarray,
    fingerprints: np.ndarray,
    displacements: np.ndarray,
    key_count: int,
) -> np.ndarray:
    """Return each key's slot. A negative displacement directly encodes the slot of a single-key group."""
    hashed = _mix64(
        fingerprints ^ _mix64(locators + displacements.astype(np.uint64))
    ) % np.uint64(key_count)
    return np.where(displacements < 0, ~displacements, hashed.astype(np.int64))


def find_displacements(locators: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Find displacements that map the keys to slots without collisions. Keys must be distinct.

    Larger groups are placed first, while most slots are free. Each displacement is tried on all pending groups
    of the same size at once, and assigned to those whose slots are free and not claimed by another key.
    """
    key_count = len(locators)
    groups = compute_groups(locators, key_count)
    sizes = np.bincount(groups, minlength=group_count(key_count))
    group_order = np.argsort(groups)
    displacements = np.zeros(len(sizes), DISPLACEMENT_DTYPE)
    occupied = np.zeros(key_count, bool)
    for size in range(sizes.max(), 1, -1):
        pending = group_order[sizes[groups[group_order]] == size].reshape(-1, size)
        for displacement in count():
            if not len(pending):
                break
            slots = compute_slots(
                locators[pending],
                fingerprints[pending],
                np.array([displacement]),
                key_count,
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            placed = (
                ~occupied[slots] & (slot_counts[inverse].reshape(slots.shape) == 1)
            ).all(axis=1)
            occupied[slots[placed]] = True
            displacements[groups[pending[placed, 0]]] = displacement
            pending = pending[~placed]
    displacements[sizes == 1] = ~np.flatnonzero(~occupied)
    return displacements


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
