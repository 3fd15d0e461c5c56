"""Read raw CSV files into one row per record.

Files are read as text lines, so even large files are read in parallel. Lines are merged only when they form
a well-formed multiline record, so an unclosed quote affects only its own line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    floor,
    lead,
    left,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    url_decode,
    when,
)

from shelfwise.functions.csv_cells import (
    ends_multiline_field,
    has_field_count,
    starts_multiline_field,
    split_fields,
    unquote,
)
from shelfwise.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from shelfwise.operators.ordering import with_totals_before
from shelfwise.sources import files
from shelfwise.sources.inputs import InputError, snake_case
from shelfwise.sources.workspace import ScratchTable

# Quotes spanning more than this many lines are treated as two unmatched quotes rather than one multiline field.
MAX_RECORD_LINES = 1_000_000


def read_csv_files(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return the records and shared header, in snake case, of a CSV file, directory or glob.

    ``file_name`` is the path relative to the input directory. ``record_id`` is the record's starting line
    number, counted across all files in file name order.
    """
    line = col("value")
    raw_df = spark.read.text(path, lineSep="\n").select(
        struct(
            _relative_file_name(spark, path).alias("file_name"),
            "_metadata.file_block_start",
        ).alias("split"),
        monotonically_increasing_id().alias("row"),
        line.alias("line"),
        ((octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1).alias(
            "has_open_quote"
        ),
    )
    # Row ids depend on how file splits are assigned to tasks, so materialize the lines before reading them twice.
    materialized = ScratchTable(raw_df, open_quotes=count_if("has_open_quote"))
    lines = _with_line_numbers(materialized.rows)
    header_lines, header = _read_header(lines, path)
    records = lines.select(
        "record_id", "file_name", _strip_trailing_cr(col("line")).alias("csv_text")
    )
    if materialized.metrics["open_quotes"] > 1:
        multiline_df = _find_multiline_records(lines, len(header))
        merged_ids = ScratchTable(
            multiline_df.select(
                explode(sequence("record_id", "last")).alias("record_id")
            )
        )
        records = lookup_join(
            records, merged_ids, "record_id", "left_anti"
        ).unionByName(multiline_df.select(records.columns))
    return records.where(~col("csv_text").isin(header_lines)), header


def _relative_file_name(spark: SparkSession, path: str) -> Column:
    """Return the path relative to the input root, so file identity and order stay stable if the input moves."""
    file_system, root = files.locate(spark, path)
    while not file_system.isDirectory(root):
        root = root.getParent()
    full_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    rel_path = substr(
        regexp_replace(full_path, r"^[^/]*:(//[^/]*)?", ""),
        lit(len(root.toUri().getPath()) + 1),
    )
    return ltrim(rel_path, lit("/"))


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    splits = lines.groupBy("split").agg(
        F.min("row").alias("first_row"), count("*").alias("lines")
    )
    offsets = with_totals_before(splits, ["split"], lines_before=col("lines"))
    index_in_split = col("row") - col("first_row")
    return lookup_join(
        lines, offsets, "split", counted_small=offsets.row_count <= MAX_BROADCAST_ROWS
    ).select(
        (col("lines_before") + index_in_split).alias("record_id"),
        "split.file_name",
        "line",
        "has_open_quote",
        ((col("split.file_block_start") == 0) & (index_in_split == 0)).alias(
            "is_header"
        ),
    )


def _read_header(lines: DataFrame, path: str) -> tuple[list[str], list[str]]:
    """Return the distinct raw header lines and the normalized column names, which must match across files."""
    first_lines = (
        lines.where("is_header")
        .select(_strip_trailing_cr(col("line")).alias("line"))
        .distinct()
    )
    header_lines, headers = [], set()
    for line, fields in first_lines.select(
        "line", transform(split_fields(col("line")), unquote)
    ).toLocalIterator():
        header_lines.append(line)
        headers.add(
            tuple(
                snake_case(field) or f"_c{index}" for index, field in enumerate(fields)
            )
        )
        if len(headers) > 1:
            raise InputError(
                f"{path}: the files have different headers, {header_lines[0]!r} and {line!r}"
            )
    if not headers:
        raise InputError(f"{path}: no CSV file with a header")
    (header,) = headers
    if len(set(header)) < len(header):
        raise InputError(f"{path}: the header {header_lines[0]!r} has a name twice")
    return header_lines, list(header)


def _find_multiline_records(lines: DataFrame, field_count: int) -> DataFrame:
    """Return the well-formed multiline records, each spanning lines ``record_id`` through ``last``."""
    spans = _spans(lines.where("has_open_quote"))
    span_line_ids = ScratchTable(
        spans.withColumn("record_id", explode(sequence("first", "last")))
    )
    sorted_lines = sort_array(collect_list(struct("record_id", "line")))["line"]
    records = (
        lookup_join(lines, span_line_ids, "record_id", "inner")
        .groupBy("file_name", "first", "last")
        .agg(_strip_trailing_cr(concat_ws("\n", sorted_lines)).alias("csv_text"))
        .where(has_field_count(col("csv_text"), field_count))
    )
    return _drop_overlapping_records(
        ScratchTable(records, replacing=span_line_ids).rows
    ).withColumnRenamed("first", "record_id")


def _drop_overlapping_records(records: DataFrame) -> DataFrame:
    """Keep every other record in each run of overlapping records, starting with the first.

    Records overlap when a line, such as a lone quote, could either end one record or start the next.
    Runs are detected and numbered from line numbers alone, so a run of any length is distributed across tasks.
    """

    def flag_overlaps(spans: DataFrame) -> DataFrame:
        return lookup_join(
            spans,
            spans.select(col("last").alias("first"), lit(True).alias("follows")),
            "first",
        )

    overlaps = ScratchTable(
        flag_overlaps(records.select("first", "last")).where("follows").drop("follows")
    )
    if not overlaps.row_count:
        return records
    is_run_start = col("follows").isNull().cast("int")
    run_counts = with_totals_before(
        flag_overlaps(overlaps.rows), ["first"], runs_before=is_run_start
    )
    runs = run_counts.rows.select(
        "first", (col("runs_before") + is_run_start).alias("run")
    )
    ranked = with_totals_before(runs, ["first"], ["run"], followers_before=lit(1))
    return lookup_join(
        records,
        ranked.rows.where("followers_before % 2 = 0").select("first"),
        "first",
        "left_anti",
    )


def _spans(unbalanced_lines: DataFrame) -> DataFrame:
    """Pair each line that opens a multiline field with the file's next unbalanced line, if that can close it."""
    line = _strip_trailing_cr(col("line"))
    block_id = floor(col("record_id") / MAX_RECORD_LINES)
    line_info = struct(
        "record_id",
        starts_multiline_field(line).alias("opens"),
        ends_multiline_field(line).alias("closes"),
    )
    # Replicate each line into the previous block for lookahead, so a window partition spans at most two blocks.
    block_ids = posexplode(array(block_id, block_id - 1)).alias("ahead", "stretch")
    replicated_df = unbalanced_lines.select(
        "file_name", line_info.alias("own"), block_ids
    )
    block_window = Window.partitionBy("file_name", "stretch").orderBy("own.record_id")
    pairs = replicated_df.withColumn("next", lead("own").over(block_window))
    first = col("own.record_id")
    last = col("next.record_id")
    valid_pairs = pairs.where("ahead = 0 AND own.opens AND next.closes").where(
        last - first < MAX_RECORD_LINES
    )
    return valid_pairs.select(first.alias("first"), last.alias("last"))


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
