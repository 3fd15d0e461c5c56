"""SimHash fingerprints of texts (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from shelfwise.llm.tasks.arrays import iter_text_chunks

HASH_SEED = 42
SHINGLES_PER_CHUNK = 50_000


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash as eight little-endian bytes, with the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(chunk)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def with_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Replace the binary ``text`` column of each batch with a signed 64-bit ``fingerprint`` column."""
    for batch in iter_text_chunks(batches):
        packed = b"".join(
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(np.frombuffer(packed, "<i8"))
        )
