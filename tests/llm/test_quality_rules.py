"""Tests for quality rules against SQL and pure-Python reference counts."""

import re
from collections import Counter

import pytest

from shelfwise.llm.equivalents import QUALITY_VERDICTS_SQL
from shelfwise.llm.jobs import rate_quality
from shelfwise.llm.quality_rules import (
    REPORTED_COUNTS,
    Rule,
    assess_quality,
    filter_by_quality,
    rules_from_table,
)
from tests.llm.odd_rows import (
    EDGE_CASE_ROWS,
    assert_equals_sql,
    documents,
    get_executed_plan,
    prose,
)
from tests.support import assert_same_rows, read_table_rows

WORD = re.compile("[^\x20\x09-\x0d]+")


def reference_counts(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_job_matches_sql(spark, corpus):
    assert_equals_sql(rate_quality(spark, corpus), QUALITY_VERDICTS_SQL, corpus)


def test_edge_case_counts_match_reference(odd_docs):
    actual = assess_quality(odd_docs).select("doc_id", *REPORTED_COUNTS).collect()
    assert_same_rows(
        actual,
        [(doc_id, *reference_counts(text or "")) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_keeps_only_high_quality_documents(spark, sample_dir):
    results_by_id = {
        row.doc_id: row for row in rate_quality(spark, sample_dir).collect()
    }
    labelled = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in read_table_rows(sample_dir, "labels")
    ]
    assert all(
        row.kept == (quality == 1 and not row.base_failed) for quality, row in labelled
    )


def test_threshold_table_bounds_are_inclusive(spark):
    thresholds_df = spark.sql(
        "VALUES ('size', 'n_words', 2D, 4D), ('signs', 'symbol_ratio', NULL, 0.25D)"
    )
    thresholds_df = thresholds_df.toDF("name", "signal", "minimum", "maximum")
    docs = documents(spark, enumerate(["a", "a b", "a b c #", "a b c # #"]))
    failed_rules = dict(
        assess_quality(docs, rules_from_table(thresholds_df))
        .select("doc_id", "failed_rules")
        .collect()
    )
    assert failed_rules == {0: ["size"], 1: [], 2: [], 3: ["signs", "size"]}
    assert filter_by_quality(docs, rules=[]).count() == 4
    with pytest.raises(ValueError, match="n_words"):
        Rule("unknown", "beauty")


def test_filter_preserves_columns_and_computes_signals_once(spark):
    docs = documents(spark, [(1, prose(1)), (1, prose(1)), (2, None), (3, "ha " * 99)])
    filtered_df = filter_by_quality(docs)
    plan = get_executed_plan(filtered_df)
    assert plan.count("sort_array") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.collect() == docs.where("doc_id = 1").collect()
    )
