"""Executor-side steps of the distinct-word shuffle: pre-tokenize blocks, encode shards, reassemble documents.

A *parcel* is the shuffle payload for one block and shard: its distinct words, or the token ids returned for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import Broadcast, TaskContext
from xxhash import xxh32_intdigest

from shelfwise.llm.tasks.arrays import (
    list_array,
    list_lengths,
    lengths_to_offsets,
    iter_run_slices,
    iter_chunk_slices,
    iter_text_chunks,
)

# This byte never occurs in valid UTF-8.
WORD_SEPARATOR = b"\xff"
SPLIT_CHUNK_BYTES = 1 << 18


def split_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, shards: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of documents, with its pre-tokens' dictionary indices (``slots``) and its ``parcels``."""
    # The outer group makes ``findall`` return the full match even if the pattern has its own capture groups.
    pre_tokenizer = regex.compile(f"({pattern})")
    block_id = TaskContext.get().partitionId() << 32
    buffer = []
    buffer_bytes = 0
    for batch in iter_text_chunks(batches, min(SPLIT_CHUNK_BYTES, block_bytes)):
        words = [_matches(pre_tokenizer, text) for text in batch["text"].to_pylist()]
        buffer.append(
            pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "words": pa.array(words, pa.list_(pa.string())),
                }
            )
        )
        if (buffer_bytes := buffer_bytes + buffer[-1].nbytes) >= block_bytes:
            yield _build_block_row(block_id, buffer, shards)
            block_id = block_id + 1
            buffer = []
            buffer_bytes = 0
    if buffer:
        yield _build_block_row(block_id, buffer, shards)


def encode_parcels(
    batches: Iterator[pa.RecordBatch], rank_file: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode one shard's payloads to token ids. Each distinct word goes to a single task and is encoded once."""
    encoder = rank_file.value
    sentinel = np.iinfo(encoder.id_type).max

    @cache
    def encode_and_pack(word: bytes) -> bytes:
        return np.array(
            [*encoder.encode_word(word), sentinel], encoder.id_type
        ).tobytes()

    for batch in batches:
        word_lists = (
            zstandard.decompress(words.as_py()).split(WORD_SEPARATOR)
            for words in batch["words"]
        )
        id_payloads = [
            zstandard.compress(b"".join(map(encode_and_pack, words)))
            for words in word_lists
        ]
        yield batch.drop_columns("words").append_column(
            "ids", pa.array(id_payloads, pa.binary())
        )


def assemble_blocks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Rebuild each document's ``ids`` from its block's encoded payloads (``answers``), expected in shard order."""
    for batch in batches:
        for doc_ids, word_counts, slots, shards, id_payloads in zip(*batch.columns):
            word_ids = _ids_by_slot(
                id_payloads.as_py(), _decompress_uint32(shards.as_py()), id_type
            )
            word_slots = _decompress_uint32(slots.as_py())
            counts = word_counts.values.to_numpy()
            bounds = lengths_to_offsets(counts)
            for chunk in iter_chunk_slices(8 * counts):
                start = bounds[chunk.start]
                end = bounds[chunk.stop]
                ids = word_ids.take(word_slots[start:end])
                offsets = lengths_to_offsets(list_lengths(ids))[
                    bounds[chunk.start : chunk.stop + 1] - start
                ]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[chunk],
                        "ids": list_array(ids.flatten(), offsets),
                    }
                )


def _matches(pre_tokenizer: regex.Pattern, text: str) -> list[str]:
    matches = pre_tokenizer.findall(text)
    return matches if pre_tokenizer.groups == 1 else [groups[0] for groups in matches]


def _build_block_row(
    block_id: int, batches: list[pa.RecordBatch], shard_count: int
) -> pa.RecordBatch:
    documents = pa.Table.from_batches(batches)
    dict_array = (
        pc.list_flatten(documents["words"]).dictionary_encode().combine_chunks()
    )
    word_indices = dict_array.indices.to_numpy()
    # Frequent words get low slots and ties sort alphabetically, so both slots and words compress well.
    frequencies = pa.table(
        {"count": np.bincount(word_indices), "word": dict_array.dictionary}
    )
    order = pc.sort_indices(
        frequencies, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    words = dict_array.dictionary.take(order).cast(pa.binary())
    shards = np.fromiter(
        map(xxh32_intdigest, words.to_numpy(zero_copy_only=False)), np.uint32
    ) % np.uint32(shard_count)
    shard_order = np.argsort(shards, kind="stable")
    word_payloads = [
        {
            "shard": int(shards[shard_order[run.start]]),
            "words": _compress_words(words.take(shard_order[run])),
        }
        for run in iter_run_slices(shards[shard_order])
    ]
    row_offsets = np.array([0, len(documents)])
    return pa.record_batch(
        {
            "block": [block_id],
            "doc_ids": list_array(documents["doc_id"].combine_chunks(), row_offsets),
            "word_counts": list_array(list_lengths(documents["words"]), row_offsets),
            "slots": [
                _compress_uint32(np.argsort(order).astype(np.uint32)[word_indices])
            ],
            "shards": [_compress_uint32(shards)],
            "parcels": pa.array(
                [word_payloads],
                pa.list_(pa.struct({"shard": pa.int32(), "words": pa.binary()})),
            ),
        }
    )


def _compress_words(words: pa.Array) -> bytes:
    return zstandard.compress(WORD_SEPARATOR.join(words.to_numpy(zero_copy_only=False)))


def _ids_by_slot(
    id_payloads: list[bytes] | None, shards: np.ndarray, id_type: np.dtype
) -> pa.ListArray:
    delimited_ids = np.frombuffer(
        b"".join(map(zstandard.decompress, id_payloads or [])), id_type
    )
    is_sentinel = delimited_ids == np.iinfo(id_type).max
    offsets = np.concatenate(
        [[0], np.flatnonzero(is_sentinel) - np.arange(len(shards))]
    )
    ids_in_shard_order = list_array(
        delimited_ids[~is_sentinel].astype(np.int32), offsets
    )
    return ids_in_shard_order.take(np.argsort(np.argsort(shards, kind="stable")))


def _compress_uint32(values: np.ndarray) -> bytes:
    """Byte-shuffle the values (all lowest bytes first, then all second bytes and so on) and compress with zstd."""
    return zstandard.compress(
        values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_uint32(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
    )
