"""Column expressions that split CSV records into fields and parse numeric values.

Spark's ``from_csv`` repairs stray quotes, accepts numbers such as ``1d``, and misparses the record
that follows certain control characters. An audit must report malformed data instead, so the accepted
formats are defined explicitly here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, replace, when

from shelfwise.functions.numbers import finite_or_null
from shelfwise.functions.text import full_match

# Field values treated as null; the same ones that pandas reads as missing.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear in time and constant in stack depth for fields of any length.
QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?>"{QUOTED_TEXT_PATTERN}"|[^,"\r\n]*+)'
INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def has_field_count(record: Column, count: int) -> Column:
    """Check whether the record consists of exactly ``count`` unquoted or properly quoted fields."""
    return full_match(record, ",".join([FIELD_PATTERN] * count))


def starts_multiline_field(line: Column) -> Column:
    """Check whether the line is zero or more valid fields followed by an unterminated quoted field."""
    return full_match(line, f'(?:{FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}')


def ends_multiline_field(line: Column) -> Column:
    """Check whether the line is the end of a quoted field followed by zero or more valid fields."""
    return full_match(line, f'{QUOTED_TEXT_PATTERN}"(?:,{FIELD_PATTERN})*+')


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({FIELD_PATTERN})"), 1)


def unquote(cell: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Unquoted fields are unchanged."""
    content = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def is_missing(text: Column) -> Column:
    """Check whether the text is empty or a null marker."""
    return text.isin(*NULL_MARKERS)


def present_text(text: Column) -> Column:
    """Return the text, or null if it is a null marker."""
    return when(~is_missing(text), text)


def whole_number(text: Column) -> Column:
    """Parse the text as a BIGINT, returning null unless the entire string is an integer."""
    return when(full_match(text, INTEGER_PATTERN), text).cast("bigint")


def decimal_number(text: Column) -> Column:
    """Parse the text as a DOUBLE, returning null unless the entire string is a finite decimal number."""
    return when(
        full_match(text, DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )
