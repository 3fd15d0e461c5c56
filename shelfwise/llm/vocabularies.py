"""Locate and load pretrained tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from shelfwise.llm.tasks.text_encoder import TextEncoder
from shelfwise.sources import files
from shelfwise.sources.inputs import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(spark: SparkSession, tokenizer: str) -> bytes:
    """Read a tokenizer file on the driver. Its contents are later broadcast, so executors need no local copy.

    ``tokenizer`` is a Spark-readable URI, a local path, or a file name in the ``TOKENIZER_DIR`` directory.
    """
    if "/" not in tokenizer:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise InputError(
                f"Give the path of {tokenizer}, or set {TOKENIZER_DIR_ENV_VAR} to its folder."
            )
        tokenizer = f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{tokenizer}"
    path = tokenizer if ":/" in tokenizer else f"file:{os.path.abspath(tokenizer)}"
    if not files.exists(spark, path):
        raise InputError(f"No tokenizer file at {tokenizer}")
    return files.read_bytes(spark, path)


def load_encoder(spark: SparkSession, tokenizer: str) -> TextEncoder:
    """Load an encoder from a ``.json`` or ``.model`` tokenizer file."""
    return TextEncoder(tokenizer, read_vocabulary(spark, tokenizer))
