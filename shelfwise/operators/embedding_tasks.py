"""Executor-side mean pooling of word vectors."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def mean_vectors(
    token_lists: pa.Array, word_to_index: dict[str, int], vectors: np.ndarray
) -> pa.Array:
    """Compute ``token_count``, ``known_count`` and the mean ``title_vector`` for each non-empty token list."""
    tokens = token_lists.flatten().dictionary_encode()
    word_ids = np.array(
        [word_to_index.get(word, -1) for word in tokens.dictionary.to_pylist()],
        np.int64,
    )[tokens.indices]
    token_counts = pc.list_value_length(token_lists).to_numpy().astype(np.int32)
    num_rows = len(token_counts)
    vector_size = vectors.shape[1]
    row_indices = np.repeat(np.arange(num_rows), token_counts)[word_ids >= 0]
    known_ids = word_ids[word_ids >= 0]
    sums = np.column_stack(
        [
            np.bincount(row_indices, dim_values, num_rows)
            for dim_values in vectors[known_ids].T
        ]
    )
    offsets = np.arange(num_rows + 1, dtype=np.int32) * vector_size
    fields = {
        "token_count": token_counts,
        "known_count": np.bincount(row_indices, minlength=num_rows).astype(np.int32),
        "title_vector": pa.ListArray.from_arrays(
            offsets, (sums / token_counts[:, None]).ravel()
        ),
    }
    return pa.record_batch(fields).to_struct_array()
