"""Input table definitions, schema validation, and batch and streaming readers."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from shelfwise.sources import files
from shelfwise.sources.stored import StoredTable

# Maps each declared type to the source types that may be cast to it.
COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
    "array<double>": ("array<float>", "vector"),
}

# Micro-batch size for a backlog: large enough to saturate the cluster, small enough to reprocess after a restart.
BATCH_BYTES_PER_CORE = 1 << 30


class InputError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


@dataclass(frozen=True)
class InputTable:
    """An input table stored as the Parquet file or directory ``<name>.parquet``.

    Batch jobs also accept a ``StoredTable`` called ``<name>``, so one job's output can be another's input.
    If the ``optional_id`` column is missing, they generate it from a hash of the row.
    """

    name: str
    columns: Mapping[str, str]
    optional_id: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str, *column_names: str) -> DataFrame:
        """Read the given columns, or all declared ones. Any ``InputError`` is raised before rows are read."""
        if files.exists(spark, self.path(data_dir)):
            return self.conform(spark.read.parquet(self.path(data_dir)), *column_names)
        stored_table = StoredTable(spark, f"{data_dir}/{self.name}")
        if not stored_table.exists():
            raise InputError(f"{self.name}: no Parquet table at {self.path(data_dir)}")
        return self.conform(stored_table.read(), *column_names)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream that picks up files as they arrive."""
        self._check_streamable(spark, data_dir)
        # A plain path must be a directory, whereas a glob also matches a single file.
        glob_pattern = f"{data_dir}/{{{self.name}.parquet}}"
        batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # By default, Spark skips files more than a week older than the newest one it has seen.
        return reader.option("maxFileAge", "36500d").parquet(glob_pattern)

    def conform(self, df: DataFrame, *column_names: str) -> DataFrame:
        """Select, validate and cast the columns, accepting either ``sales_rank`` or ``salesRank`` naming."""
        expected = {name: self.columns[name] for name in column_names or self.columns}
        if self.optional_id in expected and self.optional_id not in map(
            snake_case, df.columns
        ):
            df = df.withColumn(self.optional_id, xxhash64("*"))
        actual = {snake_case(name): (name, data_type) for name, data_type in df.dtypes}
        actual |= {
            name: (name, data_type) for name, data_type in df.dtypes if name in expected
        }
        errors = []
        for name, expected_type in expected.items():
            if name not in actual:
                errors.append(f"column {name} is absent")
            elif actual[name][1] not in (
                expected_type,
                *COMPATIBLE_TYPES.get(expected_type, ()),
            ):
                errors.append(
                    f"column {name} is {actual[name][1]}, not {expected_type}"
                )
        if errors:
            raise InputError(f"{self.name}: {'; '.join(errors)}")
        return df.select(
            [
                _cast_if_needed(*actual[name], dtype).alias(name)
                for name, dtype in expected.items()
            ]
        )

    def _check_streamable(self, spark: SparkSession, data_dir: str) -> None:
        """Require the declared column names, since a stream would read a differently named column as nulls."""
        try:
            column_names = spark.read.parquet(self.path(data_dir)).columns
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise InputError(
                f"{self.name}: no Parquet table at {self.path(data_dir)}"
            ) from error
        if missing := [name for name in self.columns if name not in column_names]:
            raise InputError(
                f"{self.name}: a stream needs the columns {', '.join(missing)} under these names"
            )


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``reviewerID`` or ``Reviewer id`` to ``reviewer_id``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|\W+", "_", name.strip()).lower()


def _cast_if_needed(name: str, actual_type: str, expected_type: str) -> Column:
    if actual_type == "vector":
        return vector_to_array(col(name))
    return col(name) if actual_type == expected_type else col(name).cast(expected_type)


REVIEWS = InputTable(
    "reviews",
    {
        "reviewer_id": "string",
        "asin": "string",
        "overall": "double",
        "helpful": "string",
        "unix_review_time": "bigint",
    },
)
PRODUCTS = InputTable(
    "products",
    {
        "asin": "string",
        "title": "string",
        "brand": "string",
        "price": "double",
        "categories": "array<array<string>>",
        "sales_rank": "map<string,int>",
        "related": "map<string,array<string>>",
    },
)
PROCESSED_PRODUCTS = InputTable(
    "products_processed", {"asin": "string", "title": "string", "category": "string"}
)

_EXAMPLE_COLUMNS = {
    "example_id": "bigint",
    "features": "array<double>",
    "overall": "double",
}
RATING_TRAIN = InputTable("rating_train", _EXAMPLE_COLUMNS, optional_id="example_id")
RATING_TEST = InputTable("rating_test", _EXAMPLE_COLUMNS, optional_id="example_id")

_RECORD_COLUMNS = {"record_id": "bigint", "file_name": "string", "csv_text": "string"}
REVIEW_RECORDS = InputTable("review_csv", _RECORD_COLUMNS)
PRODUCT_RECORDS = InputTable("product_csv", _RECORD_COLUMNS)
