"""Tests for sequence packing against pure-Python chunking of the tokenizer library's token IDs."""

import zlib
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm.jobs import TOKENIZER, pack_sequences
from shelfwise.llm.packing import LengthBuckets
from tests.llm.odd_rows import EDGE_CASE_ROWS, library_ids, get_executed_plan
from tests.support import assert_same_rows, read_table_rows


def reference_chunks(rows, max_length):
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 0], "<u4")
        start = 0
        length = max_length
        while start < len(ids):
            while start + length > len(ids):
                length //= 2
            yield doc_id, start, length, zlib.crc32(ids[start : start + length]), len(
                ids
            )
            start += length


def assert_packed(chunks, rows, max_length):
    assert_same_rows(
        [chunk[:5] for chunk in chunks], list(reference_chunks(rows, max_length))
    )
    assert len({chunk.sequence_id for chunk in chunks}) == len(chunks) and not any(
        chunk.offset for chunk in chunks
    )


def test_job_packs_each_token_into_exactly_one_sequence(spark, plain_corpus):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(plain_corpus, "documents")
    ]
    assert_packed(pack_sequences(spark, plain_corpus).collect(), rows, 1024)


def test_packs_edge_cases_and_reads_without_shuffle(
    odd_docs, tmp_path, without_broadcast
):
    buckets = LengthBuckets.write(
        odd_docs, str(tmp_path), TOKENIZER, end_id=0, max_length=64
    )
    chunks = buckets.listing().collect()
    assert_packed(chunks, EDGE_CASE_ROWS, 64)
    assert buckets.sizes() == Counter(len(chunk.ids) // 4 for chunk in chunks)
    assert {path.name for path in tmp_path.glob("sequences/length=*")} == {
        f"length={2**n}" for n in range(7)
    }
    assert "Exchange" not in get_executed_plan(buckets.sequences())


@pytest.mark.parametrize("max_length", [0, 1000, -4])
def test_max_length_must_be_power_of_two(odd_docs, tmp_path, max_length):
    with pytest.raises(ValueError, match="power of two"):
        LengthBuckets.write(odd_docs, str(tmp_path), TOKENIZER, 0, max_length)
