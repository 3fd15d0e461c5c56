"""Tests for SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import re
import string

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfwise.llm.documents import filter_kept_documents
from shelfwise.llm.jobs import find_near_duplicates
from shelfwise.llm.simhash import (
    SimHashSettings,
    cluster_near_duplicates,
    find_spanning_edges,
)
from shelfwise.llm.tasks.bit_slices import find_pairs_within_radius
from shelfwise.llm.tasks.fingerprints import fingerprint
from shelfwise.sources.local import create_local_df
from shelfwise.sources.workspace import CountedFrame
from tests.llm.odd_rows import EDGE_CASE_ROWS
from tests.support import assert_same_rows, read_table_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWER))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def brute_force_close_pairs(fingerprints, radius=3):
    unsigned = np.array([value % 2**64 for value in map(int, fingerprints)], np.uint64)
    return list(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius, 1)
            )
        )
    )


def find_connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            for member in merged:
                components[member] = merged
    return components


def reference_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        len(rows), brute_force_close_pairs(fingerprints)
    )
    min_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in components
    ]
    return [
        (row[0], f"{value:016x}", min_id, row[0] == min_id)
        for row, value, min_id in zip(rows, fingerprints, min_ids)
    ]


def make_clustered_fingerprints(seed, num_centres, size, max_flips):
    """Generate distinct fingerprints, each within a few bit flips of a random cluster centre."""
    rng = np.random.default_rng(seed)
    flip_masks = np.uint64(1) << rng.integers(
        64, size=(size, max_flips), dtype=np.uint64
    )
    flip_masks = np.bitwise_xor.reduce(
        flip_masks * (rng.random((size, max_flips)) < 0.6), axis=1
    )
    return np.unique(
        rng.choice(rng.integers(2**64, size=num_centres, dtype=np.uint64), size)
        ^ flip_masks
    ).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = np.random.default_rng(radius).choice(
        make_clustered_fingerprints(radius, 5, 300, 6), 333
    )
    ends = np.repeat([1, 64, 65, 200, 333], [1, 63, 1, 135, 133])
    expected = [
        (i, j) for i, j in brute_force_close_pairs(fingerprints, radius) if j < ends[i]
    ]
    assert (
        sorted(zip(*find_pairs_within_radius(fingerprints, ends, radius)))
        == expected
        != []
    )


def test_bit_counters_do_not_overflow_on_long_text():
    assert fingerprint(b"ha " * 200_000, 3) == fingerprint(b"HA ha\tha", 3) != bytes(8)


def test_job_matches_brute_force_clusters(spark, plain_corpus):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(plain_corpus, "documents")
    ]
    assert_same_rows(
        find_near_duplicates(spark, plain_corpus).collect(), reference_clusters(rows)
    )


def test_clusters_edge_cases_and_keeps_one_document_per_cluster(
    odd_docs, without_broadcast
):
    clusters_df = cluster_near_duplicates(odd_docs)
    expected = reference_clusters(EDGE_CASE_ROWS)
    actual = [
        (row.doc_id, f"{row.fingerprint % 2**64:016x}", row.component_id, row.kept)
        for row in clusters_df.collect()
    ]
    assert_same_rows(actual, expected)
    deduplicated_rows = (
        filter_kept_documents(odd_docs, clusters_df).select("doc_id").collect()
    )
    assert_same_rows(deduplicated_rows, [row[:1] for row in set(expected) if row[3]])


def test_tiling_oversized_buckets_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(1, 3, 900, 6).tolist()
    distinct = CountedFrame(
        create_local_df(
            spark, [{"fingerprint": f} for f in fingerprints], "fingerprint long"
        ),
        900,
    )
    edges = find_spanning_edges(distinct, SimHashSettings(tile_rows=60)).collect()
    index_pairs = [
        (fingerprints.index(source), fingerprints.index(target))
        for source, target in edges
    ]
    assert find_connected_components(
        len(fingerprints), index_pairs
    ) == find_connected_components(
        len(fingerprints), brute_force_close_pairs(fingerprints)
    )
