"""Validate raw CSV records and parse them into typed rows.

Empty records and repeated headers are *skipped*. Any other record is *well-formed* if it has
exactly as many valid fields as the header, and *malformed* otherwise. A field in a well-formed record
is *missing* if it is empty or a null marker such as ``NA``, *readable* if its entire text parses as
the column's type, and *unreadable* otherwise. Each record is parsed independently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    explode_outer,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from shelfwise.functions import literals
from shelfwise.functions.csv_cells import (
    decimal_number,
    has_field_count,
    is_missing,
    present_text,
    split_fields,
    unquote,
    whole_number,
)
from shelfwise.functions.reviews import vote_pair
from shelfwise.sources import files
from shelfwise.sources.csv_files import read_csv_files
from shelfwise.sources.inputs import (
    PRODUCT_RECORDS,
    REVIEW_RECORDS,
    InputError,
    InputTable,
    snake_case,
)
from shelfwise.sources.stored import PART, ROWS

QUARANTINE = "quarantine"
SKIPPED = "skipped"
QUARANTINE_COLUMNS = ("record_id", "file_name", "csv_text")
RESERVED_NAMES = (*QUARANTINE_COLUMNS, PART, "missing", "damaged")

# A parser converts a field's text to a typed value, or to null if the field is missing or unreadable.
CellParser = Callable[[Column], Column]

REVIEW_PARSERS: dict[str, CellParser] = {
    "reviewer_id": present_text,
    "asin": present_text,
    "overall": decimal_number,
    "helpful": vote_pair,
    "unix_review_time": whole_number,
}
PRODUCT_PARSERS: dict[str, CellParser] = {
    "asin": present_text,
    "title": present_text,
    "brand": present_text,
    "price": decimal_number,
    "categories": literals.lists_of_strings,
    "sales_rank": literals.dict_of_integers,
    "related": literals.dict_of_string_lists,
}
INFERRED_TYPE_PARSERS: dict[str, CellParser] = {
    "string": present_text,
    "double": decimal_number,
    "bigint": whole_number,
}


@dataclass(frozen=True)
class CsvRecords:
    """Raw CSV records (``record_id``, ``file_name``, ``csv_text``) with a parser for each header column.

    Record ids define the record order. If ``ids_restart`` is set, as it is for CSV files, ids restart
    with each batch and file names define the order across batches.
    """

    records: DataFrame
    readers: Mapping[str, CellParser]
    ids_restart: bool = False

    @classmethod
    def from_files(
        cls, spark: SparkSession, path: str, parsers: Mapping[str, CellParser]
    ) -> CsvRecords:
        """Read CSV files that have the required columns in any order. Extra columns are read as strings."""
        records, header = read_csv_files(spark, path)
        if missing_cols := [name for name in parsers if name not in header]:
            raise InputError(f"{path}: the header lacks {', '.join(missing_cols)}")
        return cls(
            records,
            {
                _escape_reserved_name(name): parsers.get(name, present_text)
                for name in header
            },
            ids_restart=True,
        )

    def where(self, condition: Column) -> CsvRecords:
        """Filter records by a condition on their id, file name or raw text."""
        return replace(self, records=self.records.where(condition))

    def cells(self) -> DataFrame:
        """Return the id, file name and unparsed fields of each well-formed record."""
        return self._cut(explode).select("record_id", "file_name", *self.readers)

    def typed(self) -> DataFrame:
        """Return each well-formed record's id, file name, parsed values and a struct of ``missing`` flags."""
        missing_flags = struct(
            *[is_missing(col(name)).alias(name) for name in self.readers]
        )
        return self.cells().select(
            "record_id", "file_name", *self._values(), missing_flags.alias("missing")
        )

    def routed(self) -> DataFrame:
        """Label every record with its ``part``: ``rows``, ``quarantine`` or ``skipped``.

        Well-formed records are parsed and flagged as ``damaged`` if any field is unreadable. Only quarantined
        records keep ``csv_text``.
        """
        present_count = sum(
            (~is_missing(col(name))).cast("int") for name in self.readers
        )
        parsed_count = sum(col(name).isNotNull().cast("int") for name in self.readers)
        quarantined_text = when(col(PART) == QUARANTINE, col("csv_text")).alias(
            "csv_text"
        )
        return (
            self._cut(explode_outer)
            .select(
                "record_id",
                "file_name",
                PART,
                quarantined_text,
                *self._values(),
                present_count.alias("_filled"),
            )
            .withColumn("damaged", parsed_count < col("_filled"))
            .drop("_filled")
        )

    def rejects(self) -> DataFrame:
        """Return one row per malformed record (with ``column_name`` set to ``*``) and per unreadable field."""
        reject_exprs = [when(col(PART) == QUARANTINE, col("csv_text"))]
        reject_exprs += [
            when(~is_missing(col(name)) & parser(col(name)).isNull(), col(name))
            for name, parser in self.readers.items()
        ]
        return (
            self._cut(explode_outer)
            .select(
                "record_id",
                "file_name",
                posexplode(array(*reject_exprs)).alias("position", "raw_text"),
            )
            .where(col("raw_text").isNotNull())
            .select(
                "record_id",
                get(lit(["*", *self.readers]), "position").alias("column_name"),
                "file_name",
                when(col("position") == 0, "malformed")
                .otherwise("unreadable")
                .alias("reason"),
                "raw_text",
            )
        )

    def column_types(self, text_columns: Sequence[str] = ()) -> DataFrame:
        """Count each column's missing, integer, decimal and text values, and infer the narrowest type that fits.

        ``text_columns`` are always typed as strings, so values like ``0042`` keep their leading zeros.
        """
        count_names = ("missing_cells", "whole_cells", "decimal_cells", "text_cells")

        def classify_field(text: Column) -> Column:
            is_integer = whole_number(text).isNotNull()
            is_decimal = decimal_number(text).isNotNull()
            return (
                when(is_missing(text), 0)
                .when(is_integer, 1)
                .when(is_decimal, 2)
                .otherwise(3)
            )

        def count_by_type(name: str) -> Column:
            counts = [
                count_if(col(name) == code).alias(count_name)
                for code, count_name in enumerate(count_names)
            ]
            return struct(lit(name).alias("column_name"), *counts)

        inferred_type = (
            when(
                col("column_name").isin(*text_columns) | (col("text_cells") > 0),
                "string",
            )
            .when(col("decimal_cells") > 0, "double")
            .when(col("whole_cells") > 0, "bigint")
            .otherwise("string")
        )
        return (
            self.cells()
            .select([classify_field(col(name)).alias(name) for name in self.readers])
            .agg(array(*map(count_by_type, self.readers)).alias("tallies"))
            .select(inline("tallies"))
            .withColumn("inferred_type", inferred_type)
        )

    def with_inferred_types(
        self, overrides: Mapping[str, str] | None = None
    ) -> CsvRecords:
        """Return a copy that parses with the types inferred by ``column_types``. ``overrides`` take precedence."""
        explicit_types = {
            _escape_reserved_name(snake_case(name)): dtype
            for name, dtype in (overrides or {}).items()
        }
        if unsupported := set(explicit_types.values()) - INFERRED_TYPE_PARSERS.keys():
            raise InputError(
                f"A column can be {', '.join(INFERRED_TYPE_PARSERS)}, but not {', '.join(sorted(unsupported))}."
            )
        types = {
            row.column_name: row.inferred_type for row in self.column_types().collect()
        } | explicit_types
        return replace(
            self,
            readers={name: INFERRED_TYPE_PARSERS[types[name]] for name in self.readers},
        )

    def _cut(self, explode_fn: Callable[[Column], Column]) -> DataFrame:
        text = col("csv_text")
        part = (
            when(text.isin("", ",".join(self.readers)), SKIPPED)
            .when(has_field_count(text, len(self.readers)), ROWS)
            .otherwise(QUARANTINE)
        )
        # The generator blocks predicate pushdown. Without it, a filter on a field would be pushed down
        # and re-split the record for every reference to that field.
        fields = explode_fn(when(col(PART) == ROWS, array(split_fields(text))))
        field_cols = {
            name: unquote(get("_cells", position))
            for position, name in enumerate(self.readers)
        }
        return (
            self.records.withColumn(PART, part)
            .select("*", fields.alias("_cells"))
            .withColumns(field_cols)
        )

    def _values(self) -> list[Column]:
        return [parser(col(name)).alias(name) for name, parser in self.readers.items()]


def part_columns(routed_df: DataFrame) -> dict[str, Sequence[str]]:
    """Return the output columns for the ``rows`` and ``quarantine`` parts of routed records."""
    value_cols = [
        name
        for name in routed_df.columns
        if name not in (*QUARANTINE_COLUMNS, PART, "damaged")
    ]
    return {ROWS: ["record_id", *value_cols], QUARANTINE: QUARANTINE_COLUMNS}


def read_review_records(spark: SparkSession, data_dir: str) -> CsvRecords:
    """Read raw reviews from ``review_csv.parquet``, falling back to the CSV files in ``review_csv/``."""
    return _read(spark, data_dir, REVIEW_RECORDS, REVIEW_PARSERS)


def read_product_records(spark: SparkSession, data_dir: str) -> CsvRecords:
    """Read the raw catalog from ``product_csv.parquet``, falling back to the CSV files in ``product_csv/``."""
    return _read(spark, data_dir, PRODUCT_RECORDS, PRODUCT_PARSERS)


def _escape_reserved_name(name: str) -> str:
    """Append an underscore if the name collides with a reserved metadata column."""
    return f"{name}_" if name in RESERVED_NAMES else name


def _read(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    parsers: Mapping[str, CellParser],
) -> CsvRecords:
    csv_dir = f"{data_dir}/{table.name}"
    if not files.exists(spark, table.path(data_dir)) and files.exists(spark, csv_dir):
        return CsvRecords.from_files(spark, csv_dir, parsers)
    return CsvRecords(table.read(spark, data_dir), parsers)
