"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

Evaluation needs no shuffle and runs no Python on the executors. The cost per text is that of sorting its words once.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from shelfwise.functions.structs import record
from shelfwise.llm.documents import (
    WHITESPACE_CHARS,
    restore_columns,
    alias_columns_by_position,
    text_or_empty,
)
from shelfwise.llm.expressions import let, safe_divide

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_LINE_PATTERN = rf"^[{WHITESPACE_CHARS}]*[-*•‣◦▪]"
ELLIPSIS_LINE_PATTERN = rf"(?:\.\.\.|…)[{WHITESPACE_CHARS}]*\z"
NGRAM_SIZE = 3

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with be as this by are at from have or an not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans au sur par pas avec il ne
    de la que el en y los se del las por un con una no su para al es lo como más
    """.split())

# Quality signals available to rules, derived from the struct returned by ``_counts``.
SIGNALS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda counts: counts["n_words"],
    "mean_word_length": lambda counts: safe_divide(
        counts["word_chars"], counts["n_words"]
    ),
    "symbol_ratio": lambda counts: safe_divide(counts["n_symbols"], counts["n_words"]),
    "stop_word_ratio": lambda counts: safe_divide(
        counts["n_stop_words"], counts["n_words"]
    ),
    "repeat_word_ratio": lambda counts: safe_divide(
        counts["n_repeat_words"], counts["n_words"]
    ),
    "dup_line_ratio": lambda counts: safe_divide(
        counts["n_dup_lines"], counts["n_lines"]
    ),
    "bullet_line_ratio": lambda counts: safe_divide(
        counts["n_bullet_lines"], counts["n_lines"]
    ),
    "ellipsis_line_ratio": lambda counts: safe_divide(
        counts["n_ellipsis_lines"], counts["n_lines"]
    ),
}
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class Rule:
    """An inclusive range check on a quality signal. A bound of ``None`` leaves that side unbounded."""

    name: str
    signal: str
    minimum: float | None = None
    maximum: float | None = None

    def __post_init__(self) -> None:
        if self.signal not in SIGNALS:
            raise ValueError(
                f"Rule {self.name}: the signal must be one of {', '.join(SIGNALS)}."
            )

    def broken_by(self, counts: Column) -> Column:
        value = SIGNALS[self.signal](counts)
        below_minimum = lit(False) if self.minimum is None else value < self.minimum
        return (
            below_minimum
            if self.maximum is None
            else below_minimum | (value > self.maximum)
        )


# Texts that fail these rules are unusable regardless of language or genre.
BASE_RULES = (
    Rule("too_short", "n_words", minimum=50),
    Rule("repetitive", "repeat_word_ratio", maximum=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_length", minimum=3, maximum=10),
    Rule("many_symbols", "symbol_ratio", maximum=0.1),
    Rule("few_stop_words", "stop_word_ratio", minimum=0.03),
    Rule("repeated_lines", "dup_line_ratio", maximum=0.5),
    Rule("mostly_bullets", "bullet_line_ratio", maximum=0.9),
    Rule("many_ellipses", "ellipsis_line_ratio", maximum=0.3),
)


def rules_from_table(thresholds: DataFrame) -> list[Rule]:
    """Load rules from a table of ``name``, ``signal``, ``minimum`` and ``maximum``, ordered by name."""
    return [
        Rule(*row)
        for row in thresholds.select("name", "signal", "minimum", "maximum")
        .orderBy("name")
        .collect()
    ]


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``REPORTED_COUNTS``, ``SIGNALS``, the ``failed_rules`` names and ``kept`` for each row.

    Words are split on ASCII whitespace and blank lines are ignored. Null text is treated as empty, with
    all counts and ratios 0. Rows are evaluated independently, regardless of id or text length, and
    thresholds are inclusive. Extra columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _evaluate_rules(rules, stop_words))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    return (
        docs.select(
            *alias_columns_by_position(docs), _evaluate_rules(rules, stop_words)
        )
        .where("kept")
        .select(restore_columns(docs))
    )


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def build_result(counts: Column) -> Column:
        failed_rules = array_compact(
            array(*[when(rule.broken_by(counts), rule.name) for rule in rules])
        )
        fields = {name: counts[name] for name in REPORTED_COUNTS}
        fields |= {name: signal(counts) for name, signal in SIGNALS.items()}
        return record(
            **fields,
            failed_rules=failed_rules.cast("array<string>"),
            kept=size(failed_rules) == 0,
        )

    # A single-row generator stops the optimizer from inlining this expression into each downstream filter.
    return inline_outer(
        transform(array(_counts(text_or_empty(), stop_words)), build_result)
    )


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return record(**{name: value.cast("long") for name, value in counts.items()})

    words = array_remove(split(text, f"[{WHITESPACE_CHARS}]"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(record(words=words, lines=lines), compute_counts)


def _ends_in_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(
        ELLIPSIS_LINE_PATTERN
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *[get(words, start + offset) for offset in range(NGRAM_SIZE)]
        )
        return record(phrase=phrase, start=start)

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["phrase"] == prev_ngram["phrase"]) | (
                ngram["phrase"] == next_ngram["phrase"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        positions = transform(
            starts,
            lambda start: array(*[start + offset for offset in range(NGRAM_SIZE)]),
        )
        return size(array_distinct(flatten(positions)))

    ngrams = transform(sequence(lit(0), size(words) - NGRAM_SIZE), build_ngram)
    return when(
        size(words) > NGRAM_SIZE, let(sort_array(ngrams), count_covered_words)
    ).otherwise(0)
