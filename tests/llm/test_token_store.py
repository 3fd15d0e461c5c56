"""Tests for the token store and its perfect hash function against the tokenizer library and raw shard files."""

import zlib

import numpy as np
import pytest
from xxhash import xxh64_digest

from shelfwise.llm.jobs import TOKENIZER, store_token_ids
from shelfwise.llm.tasks.perfect_hash import (
    find_displacements,
    compute_groups,
    compute_slots,
)
from shelfwise.llm.token_store import TokenStore
from shelfwise.sources.local import create_local_df
from tests.llm.odd_rows import EDGE_CASE_ROWS, library_ids
from tests.support import assert_same_rows, session_settings, read_table_rows

EXPECTED_STORED_ROWS = sorted(
    ((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS if doc_id is not None),
    key=lambda row: (
        row[0],
        int.from_bytes(xxh64_digest(row[1].encode(), 42), "big", signed=True),
    ),
)
FIRST_TOKEN_IDS_BY_DOC = {
    doc_id: [*library_ids(text), 2] for doc_id, text in reversed(EXPECTED_STORED_ROWS)
}


@pytest.fixture(scope="module")
def store(spark, odd_docs, tmp_path_factory):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return TokenStore.write(
            odd_docs,
            f"{tmp_path_factory.mktemp('tokens')}/a store",
            TOKENIZER,
            end_id=2,
        )


@pytest.mark.parametrize("count", [1, 2, 3, 7, 64, 1000, 100_000])
def test_hash_function_is_minimal_and_perfect(count):
    locators, fingerprints = np.random.default_rng(count).integers(
        2**64, size=(2, count), dtype=np.uint64
    )
    displacements = find_displacements(locators, fingerprints)[
        compute_groups(locators, count)
    ]
    assert sorted(compute_slots(locators, fingerprints, displacements, count)) == list(
        range(count)
    )


def test_job_round_trips_library_token_ids(spark, plain_corpus):
    expected, offset = [], 0
    for row in sorted(
        read_table_rows(plain_corpus, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*library_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(store_token_ids(spark, plain_corpus).collect(), expected)


def test_shards_contain_raw_token_ids_in_key_order(store):
    shards = [
        np.fromfile(f"{store.path}/{name}", "<u2")
        for _, (name, _) in sorted(store.reader().shards.items())
    ]
    assert len(shards) > 1
    assert np.concatenate(shards).tolist() == [
        token for _, text in EXPECTED_STORED_ROWS for token in [*library_ids(text), 2]
    ]


def test_fetch_returns_each_existing_key_once(spark, store):
    keys_df = create_local_df(
        spark, [{"doc_id": key} for key in [*range(-50, 5000), 3, None]], "doc_id int"
    )
    fetched = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
        for row in store.fetch(keys_df).collect()
    ]
    assert sorted(fetched) == sorted(FIRST_TOKEN_IDS_BY_DOC.items())


def test_point_lookups_work_without_spark(store):
    reader = store.reader()
    actual = {
        key: ids.tolist()
        for key in range(-50, 1000)
        if (ids := reader.get(key)) is not None
    }
    assert actual == FIRST_TOKEN_IDS_BY_DOC


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path):
    docs = spark.range(0, 900, 1, 6).selectExpr("7 AS doc_id", "'same' AS text")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reader = TokenStore.write(docs, str(tmp_path), TOKENIZER).reader()
    assert len(reader.shards) >= 4 and reader.get(7).tolist() == library_ids("same")


def test_supports_string_keys_and_token_ids_above_uint16(spark, tmp_path):
    docs = create_local_df(
        spark,
        [{"doc_id": "é/1", "text": "a b"}, {"doc_id": ""}],
        "doc_id string, text string",
    )
    reader = TokenStore.write(docs, str(tmp_path), TOKENIZER, end_id=70_000).reader()
    assert (reader.get("é/1").tolist(), reader.get("").tolist()) == (
        [*library_ids("a b"), 70_000],
        [70_000],
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(docs, str(tmp_path), TOKENIZER)
