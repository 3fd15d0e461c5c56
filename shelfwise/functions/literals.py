r"""Column expressions that parse Python list and dict literals.

These literals are nearly JSON. Each parser validates the text against a strict pattern for its type,
rewrites the syntax that JSON does not support (``\xNN``, trailing commas, plus signs) and passes
the result to ``from_json``. Malformed input yields null, never a partial result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    forall,
    from_json,
    get,
    map_keys,
    map_values,
    regexp_replace,
    when,
)

from shelfwise.functions.text import full_match

WHITESPACE_PATTERN = r"[ \t\r\n]*+"
ESCAPE_PATTERN = r"""\\(?:[\\'"nrt]|x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4})"""
STRING_PATTERN = rf"""(?:'(?:[^'\\\r\n]++|{ESCAPE_PATTERN})*+'|"(?:[^"\\\r\n]++|{ESCAPE_PATTERN})*+")"""
INTEGER = r"[+-]?(?:0|[1-9][0-9]*+)"

HEX_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\x"
TRAILING_COMMA_OR_PLUS_PATTERN = rf",(?={WHITESPACE_PATTERN}[\]}}])|\+(?=[0-9])"
JSON_OPTIONS = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}


def _collection_pattern(item: str, opening: str, closing: str) -> str:
    return rf"{opening}{WHITESPACE_PATTERN}(?:{item}{WHITESPACE_PATTERN}(?:,{WHITESPACE_PATTERN}|(?={closing})))*+{closing}"


def _list_pattern(item: str) -> str:
    return _collection_pattern(item, r"\[", r"\]")


def _dict_pattern(value: str) -> str:
    return _collection_pattern(
        f"{STRING_PATTERN}{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}{value}",
        r"\{",
        r"\}",
    )


def _parse_literal(text: Column, pattern: str, data_type: str) -> Column:
    cleaned = regexp_replace(
        text, f"({STRING_PATTERN})|{TRAILING_COMMA_OR_PLUS_PATTERN}", "$1"
    )
    rewritten = regexp_replace(cleaned, HEX_ESCAPE_PATTERN, r"$1\\u00")
    json_text = when(
        text.contains("\\x") | text.rlike(TRAILING_COMMA_OR_PLUS_PATTERN), rewritten
    ).otherwise(text)
    return from_json(
        when(
            full_match(text, WHITESPACE_PATTERN + pattern + WHITESPACE_PATTERN),
            json_text,
        ),
        data_type,
        JSON_OPTIONS,
    )


def _parse_dict(text: Column, value_pattern: str, value_type: str) -> Column:
    def is_valid_map(entries: Column) -> Column:
        keys = map_keys(entries)
        no_null_values = forall(map_values(entries), lambda value: value.isNotNull())
        return no_null_values & (array_size(array_distinct(keys)) == array_size(keys))

    # Validate inside a one-element array so the text is parsed once, however often the check references it.
    parsed = array(
        _parse_literal(text, _dict_pattern(value_pattern), f"map<string,{value_type}>")
    )
    return get(F.filter(parsed, is_valid_map), 0)


def lists_of_strings(text: Column) -> Column:
    """``[['Tools', 'Bolts'], ['Sale']]`` as ``array<array<string>>``."""
    return _parse_literal(
        text, _list_pattern(_list_pattern(STRING_PATTERN)), "array<array<string>>"
    )


def dict_of_integers(text: Column) -> Column:
    """Parse text like ``{'Tools': 30}`` as ``map<string,int>``, preserving key order; null on duplicate keys."""
    return _parse_dict(text, INTEGER, "int")


def dict_of_string_lists(text: Column) -> Column:
    """``{'also_viewed': ['B2']}`` as ``map<string,array<string>>``; null if a key repeats."""
    return _parse_dict(text, _list_pattern(STRING_PATTERN), "array<string>")
