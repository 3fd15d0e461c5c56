"""Encode texts to token ids, matching the output of the ``tokenizers`` or ``sentencepiece`` library."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import cached_property
from importlib import metadata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfwise.llm.tasks.arrays import (
    binary_array,
    flatten_to_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
    iter_chunk_slices,
)

# Memory limit for each worker's cache of token ids by word. Evicted words are re-encoded.
REMEMBERED_BYTES = 16 << 20
ENCODE_BATCH_BYTES = 1 << 17
JOINED_WORDS = 100


class TextEncoder:
    """Broadcastable encoder built from a tokenizer file: ``.json`` for tokenizers, ``.model`` for sentencepiece.

    Does not add special tokens, truncate or pad.
    """

    def __init__(self, file_name: str, definition: bytes):
        if not file_name.endswith((".json", ".model")):
            raise ValueError(f"{file_name} is neither a .json nor a .model tokenizer.")
        self.library = "tokenizers" if file_name.endswith(".json") else "sentencepiece"
        self.definition = definition
        config = json.loads(definition) if self.library == "tokenizers" else None
        self.word_by_word = bool(config) and _supports_whitespace_split(config)
        self._token_bytes = _token_lengths(config) if self.word_by_word else None
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    @property
    def version(self) -> str:
        """A digest of the tokenizer file and the version of the library that loads it."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.definition).hexdigest()

    @property
    def highest_id(self) -> int:
        if self.library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self.definition).vocab_size() - 1
        return max(Tokenizer.from_buffer(self.definition).get_vocab().values())

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        if self.word_by_word:
            ids, offsets = self._encode_words(texts)
        else:
            encoded = self._encode_each(texts)
            ids = encoded.flatten().to_numpy()
            offsets = lengths_to_offsets(list_lengths(encoded))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode word by word, calling the tokenizer only on cache misses, which avoids most of its work."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        cached_count = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, binary_array(data, bounds)]
        ).dictionary_encode()
        self._words = dict_array.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_new(self._words[cached_count:])]
        )
        ids = self._word_ids.take(dict_array.indices[cached_count:])
        while self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            retained_count = len(self._words) * 3 // 4
            self._words, self._word_ids = (
                self._words[:retained_count],
                self._word_ids[:retained_count],
            )
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(list_lengths(ids))[
                np.searchsorted(bounds, text_offsets)
            ],
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated groups, which halves tokenizer time, then split the ids by token byte length."""
        data, bounds = flatten_to_bytes(words)
        is_boundary = ~_safe_split_mask(data)[bounds]
        is_boundary[::JOINED_WORDS] = True
        ids = (
            self._encode_each(binary_array(data, bounds[is_boundary]).cast(pa.string()))
            .flatten()
            .to_numpy()
        )
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = [pa.array([], pa.list_(pa.uint32()))]
        for chunk in iter_chunk_slices(
            pc.binary_length(texts).to_numpy(), ENCODE_BATCH_BYTES
        ):
            encoded = self._library_call(texts[chunk].to_pylist())
            ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            encoded_chunks.append(
                list_array(
                    ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
                )
            )
        return pa.concat_arrays(encoded_chunks)

    @cached_property
    def _library_call(self) -> Callable[[list[str]], list[list[int]]]:
        """The library's batch encode function, single-threaded because Spark allocates one core per task."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.definition)
            return lambda texts: processor.encode(texts, num_threads=1)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


def _supports_whitespace_split(config: dict) -> bool:
    """Return whether the tokenizer is lossless and gives the same ids when text is split where whitespace begins."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or {" ", "\n"} & set(token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _token_lengths(config: dict) -> np.ndarray:
    """Return token byte lengths, indexed by id. A byte-level vocabulary represents each byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode())
        for token in config.get("added_tokens", [])
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or line feed follows a non-whitespace character.

    In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3. Splits are skipped after any
    character with one of these lead bytes, which only makes a few words longer.
    """
    spaces = np.flatnonzero((data[3:] == 0x20) | (data[3:] == 0x0A)) + 3
    lead_bytes = data[spaces - 3]
    after_word = (
        (data[spaces - 1] > 0x20)
        & (data[spaces - 2] != 0xC2)
        & ((lead_bytes < 0xE1) | (lead_bytes > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[after_word]] = True
    return is_boundary
