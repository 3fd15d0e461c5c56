"""Jobs that ingest raw CSV files into typed tables and track data that fails to parse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, map_entries, struct

from shelfwise.operators.deliveries import StoredCatalog
from shelfwise.operators.frames import union_with_label
from shelfwise.operators.reviewers import with_votes
from shelfwise.session import run_concurrently
from shelfwise.sources.csv_records import (
    INFERRED_TYPE_PARSERS,
    CsvRecords,
    part_columns,
    read_product_records,
    read_review_records,
)
from shelfwise.sources.outputs import OutputFolder
from shelfwise.sources.workspace import scratch_scope


@scratch_scope()
def load_review_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw reviews into the ``reviews`` table and quarantine malformed records.

    Missing or unparseable cells become null. The vote pair is split into two numeric columns; the table also
    keeps the original string so that other jobs can use it as their ``reviews`` input.
    """
    routed = with_votes(read_review_records(spark, data_dir).routed())
    table = OutputFolder.of(spark, data_dir, output_dir).table("reviews")
    return table.replace_routed(routed, part_columns(routed)).drop("helpful")


@scratch_scope()
def load_product_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw catalog into the ``products`` table and quarantine malformed records.

    Numeric-looking ids and brands remain strings. ``sales_rank`` and ``related`` are stored as maps but
    returned as arrays of entries to expose their order.
    """
    routed = read_product_records(spark, data_dir).routed()
    table = OutputFolder.of(spark, data_dir, output_dir).table("products")
    products = table.replace_routed(routed, part_columns(routed))
    return products.withColumns(
        {name: map_entries(name) for name in ("sales_rank", "related")}
    )


@scratch_scope()
def load_csv_inferred(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_paths: Mapping[str, str] | None = None,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load CSV files into ``<source>_inferred`` tables using schema inference, and return one row per cell.

    ``csv_paths`` maps each source to a file, directory or glob; it defaults to the raw reviews and products in
    ``data_dir``. Types are inferred from all cells unless overridden in ``column_types``. ``brand`` defaults
    to string.
    """
    output = OutputFolder.of(spark, data_dir, output_dir)
    if csv_paths:
        sources = {
            source: CsvRecords.from_files(spark, path, {})
            for source, path in dict(csv_paths).items()
        }
    else:
        sources = {
            "reviews": read_review_records(spark, data_dir),
            "products": read_product_records(spark, data_dir),
        }

    def load_source(source: str) -> DataFrame:
        routed = (
            sources[source]
            .with_inferred_types({"brand": "string"} | dict(column_types or {}))
            .routed()
        )
        return _unpivot_cells(
            output.table(f"{source}_inferred").replace_routed(
                routed, part_columns(routed)
            )
        )

    loaded = run_concurrently(
        spark, [partial(load_source, source) for source in sources]
    )
    return union_with_label("source", **dict(zip(sources, loaded)))


@scratch_scope()
def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every record and cell that fails to parse, so that corrupt data is not mistaken for missing data."""
    rejects = union_with_label(
        "source",
        reviews=read_review_records(spark, data_dir).rejects(),
        products=read_product_records(spark, data_dir).rejects(),
    )
    return (
        OutputFolder.of(spark, data_dir, output_dir)
        .table("csv_rejects")
        .replace(rejects)
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column from all of its cells. ``brand`` is always a string."""
    return union_with_label(
        "source",
        reviews=read_review_records(spark, data_dir).column_types(),
        products=read_product_records(spark, data_dir).column_types(
            text_columns=["brand"]
        ),
    )


@scratch_scope()
def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming product files into the ``catalog`` table, which has one current row per product.

    The backlog is merged first, followed by the latest file. Files merged by an earlier run are skipped.
    """
    catalog = StoredCatalog(
        spark, OutputFolder.resumable(spark, output_dir).path("catalog")
    )
    incoming = read_product_records(spark, data_dir)
    is_latest_file = (
        col("file_name") == incoming.records.agg(F.max("file_name")).first()[0]
    )
    catalog.merge(incoming.where(~is_latest_file))
    catalog.merge(incoming.where(is_latest_file))
    return catalog.read().select(
        "asin", "record_id", "title", "brand", "price", "versions"
    )


def _unpivot_cells(df: DataFrame) -> DataFrame:
    def build_cell(name: str, column_type: str) -> Column:
        values = [
            col(name) if dtype == column_type else lit(None).cast(dtype)
            for dtype in sorted(INFERRED_TYPE_PARSERS)
        ]
        return struct(lit(name), lit(column_type), *values).cast(f"struct<{fields}>")

    fields = "column_name string, column_type string, " + ", ".join(
        f"{k}_value {k}" for k in sorted(INFERRED_TYPE_PARSERS)
    )
    return df.select(
        "record_id",
        inline(array(*[build_cell(*column) for column in df.drop("record_id").dtypes])),
    )
