"""Column expressions for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, collate, lit, lower, split, when

UNKNOWN_TITLE = "unknown"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire text, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Replace ``''`` with null. Whitespace-only text is unchanged."""
    return when(text != "", text)


def title_or_unknown(title: Column) -> Column:
    """Return the title, or ``'unknown'`` if it is null or empty."""
    return coalesce(null_if_empty(title), lit(UNKNOWN_TITLE))


def locale_neutral_lower(text: Column) -> Column:
    """Lowercase using locale-independent Unicode rules. Plain ``lower`` depends on the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def title_tokens(title: Column) -> Column:
    """Lowercase the title and split it on spaces. Empty tokens are kept so the split is reversible."""
    return split(locale_neutral_lower(title_or_unknown(title)), " ", -1)
