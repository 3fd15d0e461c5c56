"""Tests for byte-pair encoding against tiktoken, and for lossless round-trip decoding."""

import base64
import sys
import unicodedata
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings, strategies

from shelfwise.llm.bpe import SPLIT_PATTERN, BytePairCodec, estimate_shard_count
from shelfwise.llm.jobs import RANK_FILE, round_trip_byte_pairs
from shelfwise.llm.tasks.byte_pairs import RankFile
from shelfwise.sources.local import create_local_df
from tests.llm.odd_rows import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    prose,
    tokenizer_path,
    write_corpus,
)
from tests.support import assert_same_rows, read_table_rows


def build_tiktoken_encoding(pattern):
    lines = [
        line.split()
        for line in Path(tokenizer_path(RANK_FILE)).read_bytes().splitlines()
    ]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library():
    return build_tiktoken_encoding(SPLIT_PATTERN)


@pytest.fixture(scope="module")
def rank_file():
    return RankFile(Path(tokenizer_path(RANK_FILE)).read_bytes())


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, RANK_FILE)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(strategies.text("aaenth漢éя", min_size=1, max_size=200))
def test_merges_apply_by_rank_then_left_to_right(rank_file, library, word):
    assert rank_file.encode_word(word.encode()) == library.encode_ordinary(word)


def test_round_trip_job_matches_tiktoken_and_restores_text(
    spark, plain_corpus, library
):
    expected = []
    for row in read_table_rows(plain_corpus, "documents"):
        text = row["text"] or ""
        ids = library.encode_ordinary(text)
        digests = [
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(round_trip_byte_pairs(spark, plain_corpus).collect(), expected)


def test_edge_case_rows_round_trip_across_many_blocks(odd_docs, codec, library):
    encoded = codec.encode(odd_docs, block_bytes=1)
    assert (
        get_executed_plan(encoded).count("Exchange") == 2
    ), "only the words and their ids may be shuffled"
    rows = codec.decode(encoded.select("*", encoded.ids.alias("kept_ids"))).collect()
    assert_same_rows(
        rows,
        [
            (i, library.encode_ordinary(text or ""), (text or "").encode())
            for i, text in EDGE_CASE_ROWS
        ],
    )


def test_shard_count_scales_with_corpus_size_without_changing_token_ids(
    spark, tmp_path, codec, library
):
    texts = [prose(seed) for seed in range(40)]
    path = Path(write_corpus(tmp_path, texts)) / "documents.parquet"
    docs = spark.read.parquet(str(path))
    shard_bytes = path.stat().st_size // 20 + 1
    assert (estimate_shard_count(docs), estimate_shard_count(docs, shard_bytes)) == (
        8,
        20,
    )
    encoded = codec.encode(docs, shard_bytes=shard_bytes)
    assert get_executed_plan(encoded).count("Exchange") == 2
    assert sorted(encoded.collect()) == list(
        enumerate(map(library.encode_ordinary, texts))
    )


def test_splitting_matches_tiktoken_for_assigned_unicode_characters(
    spark, codec, library
):
    characters = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) not in "Cn Co Cs Lo"
    ]
    text = "".join(
        f"{character}'s {character} {character}1" for character in characters
    )
    assert codec.encode(
        documents(spark, [(1, text)])
    ).first().ids == library.encode_ordinary(text)


def test_custom_split_pattern_supports_capture_groups(spark):
    pattern = r"(\p{L})+|(\d{1,3})|[^\p{L}\d]+"
    text = "It's 1234567, then"
    encoded = BytePairCodec(spark, RANK_FILE, pattern).encode(
        documents(spark, [(1, text)])
    )
    assert encoded.collect() == [
        (1, build_tiktoken_encoding(pattern).encode_ordinary(text))
    ]


def test_decode_returns_null_for_invalid_token_ids(spark, codec, rank_file):
    lead_byte_id = rank_file.ranks[b"\xc3"]
    id_lists = [[lead_byte_id], [], None, [1, None], [1, 99_999], [-1]]
    df = create_local_df(
        spark,
        [{"n": n, "ids": ids} for n, ids in enumerate(id_lists)],
        "n int, ids array<long>",
    )
    assert sorted(codec.decode(df.coalesce(1)).collect()) == list(
        enumerate([b"\xc3", b"", None, None, None, None])
    )
