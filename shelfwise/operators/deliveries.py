"""A persisted catalog with the latest row per product, upserted from CSV file deliveries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from shelfwise.functions.numbers import total
from shelfwise.operators.joins import lookup_join
from shelfwise.sources.csv_records import CsvRecords
from shelfwise.sources.stored import KeyedTable


def latest_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate on ``asin``, keeping the latest row by ``delivery`` and ``record_id`` and summing ``versions``."""
    value_cols = [name for name in listings.columns if name not in ("asin", "versions")]
    latest = max_by(struct(*value_cols), struct("delivery", "record_id")).alias(
        "latest"
    )
    merged = listings.groupBy("asin").agg(latest, total("versions").alias("versions"))
    return merged.select("asin", "latest.*", "versions")


class StoredCatalog:
    """A persisted catalog whose state does not depend on the order or batching of deliveries.

    Each file is a delivery. Processed file names are committed together with their rows, so
    merging a file again, for example after an interrupted run, is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, latest_listings)

    def merge(self, batch: CsvRecords) -> None:
        """Upsert products from a batch of complete files, skipping files that were already processed."""
        if self.table.exists():
            new_records = lookup_join(
                batch.records, self.table.read("deliveries"), "file_name", "left_anti"
            )
            batch = replace(batch, records=new_records)
        delivery = col("file_name") if batch.ids_restart else lit("")
        listings = (
            batch.typed()
            .where(col("asin").isNotNull())
            .select(
                delivery.alias("delivery"),
                "record_id",
                *batch.readers,
                lit(1).alias("versions"),
            )
        )
        self.table.upsert(
            latest_listings(listings),
            deliveries=batch.records.select("file_name").distinct(),
        )

    def read(self) -> DataFrame:
        """Return the latest row for each product, with its ``record_id`` and ``versions`` count."""
        return self.table.read()
