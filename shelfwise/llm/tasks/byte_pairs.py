"""Byte-pair encoding (BPE) of individual words, and decoding of token ids to bytes."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwise.llm.tasks.arrays import (
    list_array,
    list_lengths,
    lengths_to_offsets,
    iter_chunk_slices,
)


class RankFile:
    """Broadcastable contents of a BPE rank file, which has one base64-encoded token and its rank per line."""

    def __init__(self, content: bytes):
        self.content = content

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        lines = filter(None, map(bytes.split, self.content.splitlines()))
        return {base64.b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest dtype that fits every token id and leaves its maximum value free as a sentinel."""
        return np.min_scalar_type(max(self.ranks.values()) + 1)

    @cached_property
    def token_bytes(self) -> pa.RecordBatch:
        return pa.record_batch(
            {"id": pa.array(self.ranks.values(), pa.int32()), "bytes": list(self.ranks)}
        )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word in O(n log n) by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
        get_rank, size = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        # The token that starts at ``i`` ends at ``ends[i]``, and the one that ends at ``i`` starts at ``starts[i]``.
        ends = [*range(1, size + 1), None]
        starts = list(range(-1, size))
        merges = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapify(merges)
        while merges:
            _, start, middle, end = heappop(merges)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, None, start
            if start and (rank := get_rank(word[starts[start] : end])) is not None:
                heappush(merges, (rank, starts[start], start, end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heappush(merges, (rank, start, end, ends[end]))
        return [get_rank(word[start:end]) for start, end in enumerate(ends) if end]

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``ids`` with ``decoded`` by hash-joining to ``token_bytes`` and concatenating the bytes in order."""
        vocab = self.token_bytes
        for batch in batches:
            lengths = list_lengths(batch["ids"])
            for rows in iter_chunk_slices(4 * lengths):
                ids = batch["ids"][rows]
                tokens = vocab["bytes"].take(pc.index_in(ids.flatten(), vocab["id"]))
                joined = pc.binary_join(
                    list_array(tokens, lengths_to_offsets(lengths[rows])),
                    pa.scalar(b""),
                )
                yield batch[rows].drop_columns("ids").append_column(
                    "decoded", pc.if_else(ids.is_valid(), joined, None)
                )
