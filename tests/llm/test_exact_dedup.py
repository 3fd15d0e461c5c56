"""Tests for exact deduplication against SQL and a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from shelfwise.llm.documents import filter_kept_documents
from shelfwise.llm.equivalents import EXACT_DUPLICATES_SQL
from shelfwise.llm.exact_dedup import TextIndex
from shelfwise.llm.hash_directory import HashDirectory
from shelfwise.llm.jobs import find_exact_duplicates
from tests.llm.odd_rows import (
    EDGE_CASE_ROWS,
    assert_equals_sql,
    documents,
    get_executed_plan,
)
from tests.support import assert_same_rows


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), position == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for position, doc_id in enumerate(ids)
    ]


def test_job_matches_sql(spark, corpus):
    result_df = find_exact_duplicates(spark, corpus)
    assert not re.search("Python|Arrow|RDD", get_executed_plan(result_df))
    assert_equals_sql(result_df, EXACT_DUPLICATES_SQL, corpus)


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    assert HashDirectory().split({1}).buckets == (2, 3)
    unbalanced = HashDirectory().split({1, 3, 6})
    assert unbalanced.buckets == (2, 2, 2, 2, 12, 13, 7, 7)
    assert unbalanced.split({2}).buckets == (4, 4, 5, 5, 12, 13, 7, 7)


def test_deduplicates_edge_cases_with_splits_and_overflow_pages(
    spark, odd_docs, tmp_path, without_broadcast
):
    index = TextIndex(spark, str(tmp_path), capacity=3)
    result_df = index.add(odd_docs)
    expected = reference_exact_dedup(EDGE_CASE_ROWS)
    assert_same_rows(result_df.drop("text_hash").collect(), expected)
    entries = index.entries().collect()
    assert (
        max(
            Counter(
                bucket for bucket, _ in {(entry.bucket, entry.key) for entry in entries}
            ).values()
        )
        <= 3
    )
    assert (
        max(entry.copies for entry in entries) < 30
    ), "the large group of copies must have several owners"

    deduplicated_df = filter_kept_documents(odd_docs, result_df)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [row[:1] for row in expected if row[3]],
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, odd_docs, tmp_path):
    index = TextIndex(
        spark,
        str(tmp_path),
        capacity=2,
        hash_of=lambda text: xxhash64(length(text) % 3),
    )
    assert_same_rows(
        index.add(odd_docs).drop("text_hash").collect(),
        reference_exact_dedup(EDGE_CASE_ROWS),
    )
    assert index.entries().agg(F.max("chain")).first()[0] > 3


def test_incremental_batch_deduplicates_against_index_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    def add_batch(rows):
        return [row[:4] for row in sorted(index.add(documents(spark, rows)).collect())]

    index = TextIndex(spark, str(tmp_path), capacity=8)
    add_batch([(100 + i, f"text {i}") for i in range(60)])
    initial_depth = index.directory().depth
    initial_paths = set(tmp_path.glob("*/pages"))
    assert add_batch([(1, "text\t7"), (2, "new"), (3, "new")]) == [
        (1, 107, 2, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
    ]
    (rewritten_path,) = set(tmp_path.glob("*/pages")) - initial_paths
    assert spark.read.parquet(str(rewritten_path)).count() <= 2 * 8 + 3

    results = add_batch([(1000 + i, f"text {i}") for i in range(400)])
    assert [row[1] for row in results] == [*range(100, 160), *range(1060, 1400)]
    assert (
        results[7][2] == 3
        and index.directory().depth > initial_depth
        and index.entries().count() == 401
    )
