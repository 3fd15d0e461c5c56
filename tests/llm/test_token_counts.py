"""Tests for token counts and the text encoder against full-text encoding by the tokenizer libraries."""

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.jobs import TOKENIZER, count_tokens
from shelfwise.llm.tasks import text_encoder
from shelfwise.llm.token_counts import TokenCountCache
from shelfwise.sources.inputs import InputError
from tests.llm.odd_rows import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    prose,
    tokenizer_path,
)
from tests.support import assert_same_rows, read_table_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0   　",
    "  ",
    "the",
    "é",
    "©",
    "漢",
    "あ",
    "😀",
    "'s",
    "'",
    "12",
    ".",
]


def load_text_encoder(name):
    return text_encoder.TextEncoder(name, Path(tokenizer_path(name)).read_bytes())


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder():
    return load_text_encoder(TOKENIZER)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map(
            "".join
        )
    )
)
def test_word_by_word_encoding_matches_library(encoder, texts):
    assert encoder.word_by_word
    assert encode_to_lists(encoder, texts) == [library_ids(text) for text in texts]


def test_word_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(text_encoder, "REMEMBERED_BYTES", 500)
    for text in map(prose, range(5)):
        assert encode_to_lists(encoder, [text]) == [library_ids(text)]


def test_other_tokenizer_types_encode_full_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert encode_to_lists(load_text_encoder("word_bpe_49k.json"), texts) == [
        library_ids(text, "word_bpe_49k.json") for text in texts
    ]
    processor = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    assert encode_to_lists(
        load_text_encoder("piece_bpe_32k.model"), texts
    ) == processor.encode(texts)


def test_job_matches_library_token_counts(spark, plain_corpus):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(plain_corpus, "documents")
    }
    counts = {doc_id: len(library_ids(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(count_tokens(spark, plain_corpus).collect(), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, odd_docs, tmp_path, without_broadcast
):
    def count_cache_entries():
        return sum(
            len(read_table_rows(path.parent, path.stem))
            for path in tmp_path.rglob("*.parquet")
        )

    def get_expected_counts(rows):
        return [
            (doc_id, len((text or "").encode()), len(library_ids(text)))
            for doc_id, text in rows
        ]

    cache = TokenCountCache(spark, str(tmp_path), TOKENIZER)
    distinct_count = len({text or "" for _, text in EDGE_CASE_ROWS})
    assert_same_rows(
        cache.count(odd_docs).collect(), get_expected_counts(EDGE_CASE_ROWS)
    )
    assert count_cache_entries() == distinct_count
    next_batch = [*EDGE_CASE_ROWS[:9], (900, "new text"), (901, "new text")]
    assert_same_rows(
        cache.count(documents(spark, next_batch)).collect(),
        get_expected_counts(next_batch),
    )
    assert cache.count(
        documents(spark, [(1, "NEW TEXT")]), normalise=lower
    ).collect() == [(1, 8, 2)]
    assert count_cache_entries() == distinct_count + 1
    assert (
        TokenCountCache(spark, str(tmp_path), "piece_bpe_32k.model").entries().isEmpty()
    )


def test_missing_tokenizer_error_includes_file_name(spark, tmp_path):
    with pytest.raises(InputError, match="absent.json"):
        TokenCountCache(spark, str(tmp_path), "absent.json")
