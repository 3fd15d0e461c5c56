"""The matrix work of the neighbour search, run in tasks on groups whose size the caller bounds."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# The functions travel with the tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are taken in blocks that fit the processor's cache.
SCORES_PER_BLOCK = 1 << 18
MIN_BLOCK_QUERIES = 32
KMEANS_ITERATIONS = 8
RECALL_TRIALS = 1000
# More than 32-bit arithmetic can be off in a cosine.
COSINE_TOLERANCE = 1e-5


def find_nearest_candidates(tile: pa.Table, count: int) -> pa.Table:
    """For each query row, at least its ``count`` nearest other candidates. A distance is minus the cosine."""
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(tile["is_candidate"])
    ids = candidates["id"].combine_chunks()
    width = min(count + 1, len(ids))
    if not width or not len(queries):
        queries = queries.slice(0, 0)
        places = np.empty((0, 1), np.int64)
        scores = np.empty((0, 1), np.float32)
    else:
        places, scores = _top_k_dot_products(
            _to_matrix(queries["unit"]), _to_matrix(candidates["unit"]), width
        )
    own_place = pc.index_in(queries["id"], ids).fill_null(-1).to_numpy()
    is_other = places != own_place[:, None]
    hits = pa.StructArray.from_arrays(
        [pa.array(-scores[is_other]), ids.take(places[is_other])], ["distance", "id"]
    )
    offsets = np.concatenate([[0], np.cumsum(is_other.sum(axis=1))]).astype(np.int32)
    return pa.table(
        {"id": queries["id"], "hits": pa.ListArray.from_arrays(offsets, hits)}
    )


def fit_branch_centroids(sample: pa.Table, min_members: int, recall: float) -> pa.Table:
    """K-means centres for the sample of one cell, each nearest to at least ``min_members`` rows.

    ``probes`` is how many of them a query must visit to meet its neighbour with chance ``recall``.
    """
    points = _to_matrix(sample.sort_by("draw")["unit"]).astype(np.float64)
    origin = points.mean(axis=0)
    points = (points - origin).astype(np.float32)
    centres = _kmeans(points, sample["branches"][0].as_py())
    members = np.bincount(
        _nearest_indices(points, centres, 1)[:, 0], minlength=len(centres)
    )
    centres = centres[members >= min(min_members, members.max())]
    return pa.table(
        {
            "cell": pa.repeat(sample["cell"][0], len(centres)),
            "branch": np.arange(len(centres)),
            "centre": list(centres + origin),
            "probes": pa.repeat(
                _estimate_probe_count(points, centres, recall), len(centres)
            ),
        }
    )


def route_to_centroids(
    rows: pa.Table, centres: pa.Table, max_branches: int
) -> pa.Table:
    """Send each row of a cell to the branch of its nearest centre, and as a query to the next nearest.

    Going to the n-th nearest multiplies a row's ``detour`` by n, and no such step may take it beyond
    ``probes``. So a query that is only visiting this cell visits fewer of its branches.
    """
    rows = rows.drop_columns("slice")
    if not len(rows):
        return rows
    positions = _to_matrix(centres.sort_by("branch")["centre"])
    probes = centres["probes"][0].as_py()
    origin = positions.mean(axis=0)
    points = (_to_matrix(rows["unit"]) - origin).astype(np.float32)
    nearest = _nearest_indices(points, (positions - origin).astype(np.float32), probes)
    ranks = np.arange(1, probes + 1, dtype=np.int32)
    detours = rows["detour"].to_numpy()[:, None] * ranks
    row, place = np.nonzero((detours <= probes) | (ranks == 1))
    routed = rows.take(row)
    changed = {
        "cell": routed["cell"].to_numpy() * max_branches + nearest[row, place],
        "detour": detours[row, place],
        "is_candidate": routed["is_candidate"].to_numpy() & (place == 0),
    }
    return pa.table(
        {name: changed.get(name, routed[name]) for name in routed.column_names}
    )


def fit_cell_centroids(sample: pa.ChunkedArray, count: int) -> np.ndarray:
    """At most ``count`` k-means centres for a sample in random order."""
    return _kmeans(_to_matrix(sample), count).astype(np.float64)


def assign_cells(units: pa.Array, centres: np.ndarray) -> pa.Array:
    """The number of each vector's nearest centre."""
    return pa.array(_relative_distances(units, centres).argmin(axis=1))


def find_cells_to_probe(
    units: pa.Array, least_cosines: pa.Array, centres: np.ndarray
) -> pa.Array:
    """Per vector: the other cells that could hold one with at least this cosine.

    All of a cell lies beyond the plane halfway between its centre and that of the vector's own cell.
    """
    distances = _relative_distances(units, centres)
    own = distances.argmin(axis=1)
    lengths = np.square(centres).sum(axis=1)
    apart = np.sqrt(np.maximum(lengths[:, None] + lengths - 2 * centres @ centres.T, 0))
    reach = np.sqrt(
        np.maximum(2 - 2 * least_cosines.to_numpy(), 0) + 2 * COSINE_TOLERANCE
    )
    in_reach = (
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * apart[own] * reach[:, None]
    )
    in_reach[np.arange(len(own)), own] = False
    offsets = np.concatenate([[0], np.cumsum(in_reach.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(in_reach)[1].copy())


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _relative_distances(units: pa.Array, centres: np.ndarray) -> np.ndarray:
    """Squared distances to the centres, less each vector's own squared length."""
    return (
        np.square(centres).sum(axis=1)
        - 2 * _to_matrix(units).astype(np.float64) @ centres.T
    )


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    centres = points[:count]
    for _ in range(KMEANS_ITERATIONS):
        nearest = _nearest_indices(points, centres, 1)[:, 0]
        members = np.bincount(nearest, minlength=len(centres))
        sums = np.stack(
            [np.bincount(nearest, axis, len(centres)) for axis in points.T], axis=1
        )
        centres = (sums[members > 0] / members[members > 0, None]).astype(np.float32)
    return centres


def _estimate_probe_count(
    points: np.ndarray, centres: np.ndarray, recall: float
) -> int:
    """Try it on the sample. Its rows lie further apart than the cell's, so this errs on the safe side."""
    trials = points[:RECALL_TRIALS]
    neighbours = points[_nearest_indices(trials, points, min(2, len(points)))[:, -1]]
    visits = np.argsort(np.square(centres).sum(axis=1) - 2 * trials @ centres.T, axis=1)
    needed = 1 + (visits == _nearest_indices(neighbours, centres, 1)).argmax(axis=1)
    return int(np.quantile(needed, recall, method="higher"))


def _nearest_indices(points: np.ndarray, targets: np.ndarray, count: int) -> np.ndarray:
    """Per point: the places of its nearest targets by Euclidean distance, nearest first."""
    return _top_k_dot_products(
        points, targets, count, bias=-0.5 * np.square(targets).sum(axis=1)
    )[0]


def _top_k_dot_products(
    queries: np.ndarray, targets: np.ndarray, count: int, bias: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Per query: the places and values of its highest dot products with the targets, best first."""
    places = np.empty((len(queries), count), np.int64)
    scores = np.empty((len(queries), count), np.float32)
    step = max(MIN_BLOCK_QUERIES, SCORES_PER_BLOCK // len(targets))
    for start in range(0, len(queries), step):
        block = queries[start : start + step] @ targets.T
        if bias is not None:
            block += bias
        rows = np.arange(len(block))
        # For a handful of hits, repeated maxima take half the time of a partial sort.
        for rank in range(count):
            best = block.argmax(axis=1)
            places[start + rows, rank], scores[start + rows, rank] = (
                best,
                block[rows, best],
            )
            block[rows, best] = -np.inf
    return places, scores
