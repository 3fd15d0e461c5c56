"""Split tokenized documents into chunks whose lengths are powers of two."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from shelfwise.llm.tasks.arrays import (
    binary_array,
    lengths_to_offsets,
    iter_text_chunks,
)


def split_into_power_of_two_chunks(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length: full chunks first, then one per set bit of the remainder."""
    lengths = max_length >> np.arange(max_length.bit_length())
    chunk_counts = token_counts[:, None] // lengths
    chunk_counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts.sum(axis=1))
    return doc_indices, np.repeat(
        np.tile(lengths, len(token_counts)), chunk_counts.ravel()
    )


def cut_documents(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split documents, yielding one row per chunk with its token ids and offset in the document."""
    for batch in iter_text_chunks(batches):
        ids, offsets = encoder.value.encode(batch["text"], end_id)
        token_counts = np.diff(offsets)
        doc_indices, lengths = split_into_power_of_two_chunks(token_counts, max_length)
        chunk_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1] - offsets[doc_indices],
                "doc_tokens": token_counts[doc_indices],
                "ids": binary_array(ids.astype("<u4", copy=False), chunk_offsets),
                "length": lengths,
            }
        )
