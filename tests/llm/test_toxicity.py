"""Tests for toxicity scores against hand-computed values and held-out labels. The insults are synthetic test data."""

import math
import zlib

import pytest
from pyspark.sql.functions import lit, xxhash64

from shelfwise.functions.numbers import SEED
from shelfwise.llm.jobs import score_toxicity
from shelfwise.llm.models import train_toxicity_lexicon
from shelfwise.llm.tasks.lexicon_matching import (
    HOMOGLYPH_TO_LETTER,
    LexiconMatcher,
    normalise_and_tokenize,
)
from shelfwise.llm.toxicity import Lexicon, sample_by_id
from shelfwise.sources.local import create_local_df
from tests.llm.odd_rows import EDGE_CASE_ROWS, documents, get_executed_plan, prose
from tests.support import assert_same_rows, read_table_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.mark.parametrize(
    "spelling",
    [
        "NITWITS",
        "n1tw1t5",
        "n!7w!7s",
        "nіtwіtѕ",
        "ΝΙΤWΙΤS",
        "ｎｉｔｗｉｔｓ",
        "nit\u200bwits",
        "@nitwits!!",
        "nitwits$$$",
    ],
)
def test_normalises_obfuscated_spellings(spelling):
    assert normalise_and_tokenize(f"you, {spelling}.") == ["you", "nitwits"]


def test_normalises_all_homoglyphs():
    assert normalise_and_tokenize(" ".join(HOMOGLYPH_TO_LETTER)) == list(
        HOMOGLYPH_TO_LETTER.values()
    )


def test_preserves_numbers_and_accents_and_drops_standalone_symbols():
    assert normalise_and_tokenize("455 for $5 !! $ale AN\u0303O") == [
        "455",
        "for",
        "5",
        "sale",
        "año",
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("rat rat RAT", (3, 3, 3.0)),
        ("a pirate ratio", (3, 0, 0.0)),
        ("you dirty\nrat", (3, 2, 3.5)),
        ("a lab rat and a rat", (6, 1, 1.0)),
        ("rat race, lab r4t", (4, 0, 0.0)),
        ("dirty rat race", (3, 1, 2.5)),
        ("", (0, 0, 0.0)),
    ],
)
def test_matches_whole_phrases_unless_allowlisted(text, expected):
    assert (
        LexiconMatcher({"Rat": 1.0, "dirty rat": 2.5}, ["lab rat", "rat race"]).match(
            text
        )
        == expected
    )


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("1iar l1ar 114r", 3.0),
        ("iiar llar |iar 11", 0.0),
        ("fai1", 2.0),
        ("fal1", 8.0),
        ("fa11", 2.0),
        ("11ar d1ce", 0.0),
        ("b020 6oon", 4.5),
    ],
)
def test_resolves_leetspeak_digits_against_lexicon(text, weight):
    matcher = LexiconMatcher(
        {"liar": 1.0, "fail": 2.0, "fall": 8.0, "bozo": 4.0, "goon": 0.5}, ["liar dice"]
    )
    assert matcher.match(text)[2] == weight


def test_scores_depend_on_match_density(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (300, "nitwit " * 2 + prose(1, 48)),
        (301, "nitwit " * 2 + prose(1, 4948)),
    ]
    docs = documents(spark, rows)
    lexicon = Lexicon({"nitwit": 0.5})
    densities = {300: 1 / 100, 301: 1 / 5000}
    expected = [
        (doc_id, 1 / (1 + math.exp(4 - 80 * math.sqrt(densities.get(doc_id, 0)))))
        for doc_id, _ in rows
    ]
    assert_same_rows(lexicon.score(docs).select("doc_id", "score").collect(), expected)
    clean_df = lexicon.keep_clean(docs)
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(lexicon.score(docs)).count("match_lexicon") == 1
    )
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(),
        [row for row in rows if row[0] != 300],
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    results_by_id = {
        row.doc_id: row for row in score_toxicity(spark, large_dir).collect()
    }
    assert len(results_by_id) == len(read_table_rows(large_dir, "documents"))
    assert all(
        row.held_out == is_held_out(i) and row.predicted == (row.score >= 0.7)
        for i, row in results_by_id.items()
    )
    held_out = [
        label
        for label in read_table_rows(large_dir, "labels")
        if is_held_out(label["doc_id"])
    ]
    # About 6% of texts labelled toxic contain no toxic word, so no lexicon can detect them.
    for toxic, min_recall in ((1, 0.9), (0, 0.995)):
        correct = [
            results_by_id[label["doc_id"]].predicted == toxic
            for label in held_out
            if label["toxic"] == toxic
        ]
        assert sum(correct) >= min_recall * len(correct)


def test_training_ignores_held_out_labels_and_duplicates(spark, tmp_path):
    def make_text(doc_id):
        insult = "dunce" if is_held_out(doc_id) else "nitwit"
        return f"{prose(doc_id, 20)} {insult if doc_id < 60 else ''} {prose(-doc_id - 1000, 20)}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(400)] + [
        (-n, "a copied nitwit rant") for n in range(1, 99)
    ]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [
        {"doc_id": doc_id, "toxic": None if doc_id == 7 else int(doc_id < 60)}
        for doc_id, _ in rows
    ]
    create_local_df(spark, labels * 2, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    weights = train_toxicity_lexicon(spark, str(tmp_path)).weights
    assert weights.keys() & {"nitwit", "dunce", "copied", "rant", "the"} == {"nitwit"}


@pytest.mark.parametrize(
    ("count", "size"), [(50_000, 1), (50_000, 700), (30, 700), (0, 5)]
)
def test_sample_by_id_matches_full_sort(spark, count, size):
    df = spark.range(count).toDF("doc_id")
    assert sample_by_id(df, size).collect() == df.orderBy(
        xxhash64(lit(SEED), "doc_id")
    ).take(size)


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_predicts_non_toxic_without_labels(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions = [row.predicted for row in score_toxicity(spark, data_dir).collect()]
    assert predictions == [0] * len(read_table_rows(data_dir, "documents"))
