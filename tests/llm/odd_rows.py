"""Small edge-case corpora and test helpers. All text is synthetic."""

import os
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfwise.sources.local import create_local_df
from tests.support import assert_same_rows, run_sql

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "address",
    "bucket",
    "cut",
    "digest",
    "f",
    "fingerprint",
    "header",
    "identity",
    "ids",
    "kept",
    "key",
    "length",
    "n_tokens",
    "n_words",
    "page",
    "path",
    "payload",
    "row",
    "score",
    "stays",
    "text_hash",
    "_salt",
    "a.b",
    "a b",
)


def prose(seed, words=80):
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "dé",
        "fi",
        "gu",
        "lo",
        "mar",
        "ne",
        "ost",
        "pi",
        "ra",
        "sü",
        "tem",
    ]
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "a",
    "A b",
    "a  b",
    "a\tb",
    " a b",
    "a b ",
    "a\xa0b",
    "a a a a",
    "É é İ ß 😀 漢字 é \x00",
    "it's  we'll\n\n I'M 12 345 ",
    "one <|endoftext|> two  <|endoftext|>\n",
    "wide　 gap  and\xa0 more\x85   x\x1c y",
    "line\nline\n \n \nline\r\nline",
    "- a...\n* b…\n• c",
    "x" * 20_000,
    "ha " * 3000,
    "a#b $ %%% <p> | &amp; *",
    prose(1),
    prose(1),
    prose(1).upper(),
    prose(2, 30_000),
]

# The edge-case texts plus a duplicate row, an ID with two texts, a null ID, a negative ID and a large duplicate group.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, prose(3))] * 2,
    (101, prose(4)),
    (101, prose(5)),
    (None, prose(6)),
    (-7, prose(7)),
    *[(doc_id, prose(8, 20)) for doc_id in range(230, 200, -1)],
]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, adding every column in ``CONFLICTING_COLUMNS``."""
    df = create_local_df(
        spark,
        [{"doc_id": row[0], "text": row[1]} for row in rows],
        "doc_id long, text string",
    )
    return with_conflicting_columns(df.coalesce(num_partitions))


def with_conflicting_columns(df):
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def write_corpus(folder, texts, toxic=None):
    """Write the documents, labels and pages tables with one row per text, and return their directory."""
    ids = pa.array(range(len(texts)), pa.int64())
    text = pa.array(texts, pa.string())
    null_strings = pa.nulls(len(texts), pa.string())
    null_ints = pa.nulls(len(texts), pa.int32())
    tables = {
        "documents": {
            "doc_id": ids,
            "text": text,
            "lang": null_strings,
            "source": null_strings,
            "n_chars": null_ints,
        },
        "labels": {"doc_id": ids, "quality": null_ints, "toxic": toxic or null_ints},
        "pages": {"page_id": ids, "url": null_strings, "html": text},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def assert_equals_sql(df, sql, data_dir):
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def library_ids(text, name="byte_bpe_50k.json"):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
