"""Tests for raw CSV ingestion, compared against a pure Python reference parser."""

import ast
import csv
import io
import json
import math
import re
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, map_entries, spark_partition_id

from shelfwise import cli
from shelfwise.functions import literals
from shelfwise.functions.csv_cells import NULL_MARKERS
from shelfwise.plans.loading import (
    csv_rejects,
    load_csv_inferred,
    load_product_csv,
    load_review_csv,
    upsert_catalog,
)
from shelfwise.plans.quality import catalog_audit_report
from shelfwise.plans.reviewers import reviewer_profile_report
from shelfwise.sources.csv_records import CsvRecords, read_review_records
from shelfwise.sources.inputs import PRODUCTS, InputError
from shelfwise.sources.local import create_local_df
from shelfwise.sources.stored import StoredTable
from tests.made_up import (
    CATEGORY_CELLS,
    PRODUCT_HEADER,
    RANK_CELLS,
    RELATED_CELLS,
    REVIEW_HEADER,
    write_tables,
)
from tests.support import assert_same_rows, session_settings, read_table_rows

SOURCES = {
    "reviews": ("review_csv", REVIEW_HEADER),
    "products": ("product_csv", PRODUCT_HEADER),
}
QUOTED_VOTES = '"[1, 2]"'


def split(text):
    """Split a CSV record into cells, or return None if it does not round-trip with the same quoting."""
    try:
        (cells,) = csv.reader(io.StringIO(text, newline=""), strict=True)
    except (csv.Error, ValueError):
        return None
    remaining = "," + text
    for cell in cells:
        is_quoted = remaining.startswith(',"')
        if not is_quoted and '"' in cell:
            return None
        remaining = remaining[1 + len(cell) + is_quoted * (2 + cell.count('"')) :]
    return None if remaining else cells


def parse_literal(text, has_expected_type):
    if re.search(
        r"\\", re.sub(r"""\\([\\'"nrt]|x[0-9a-f]{2}|u[0-9a-f]{4})""", "", text)
    ):
        return None
    try:
        tree = ast.parse(text.strip(), mode="eval").body
        value = ast.literal_eval(tree)
    except (SyntaxError, ValueError):
        return None
    if any(
        getattr(node, "kind", None) for node in ast.walk(tree)
    ) or not has_expected_type(value):
        return None
    if isinstance(value, dict):
        return list(value.items()) if len(value) == len(tree.keys) else None
    return value


def list_of(predicate):
    return lambda value: isinstance(value, list) and all(map(predicate, value))


def dict_of(predicate):
    return lambda value: isinstance(value, dict) and all(
        is_text(k) and predicate(v) for k, v in value.items()
    )


def is_text(value):
    return isinstance(value, str)


def is_int(value):
    return type(value) is int and -(2**31) <= value < 2**31


def decimal(text):
    is_number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return float(text) if is_number and math.isfinite(float(text)) else None


REFERENCE_PARSERS = {
    "overall": decimal,
    "price": decimal,
    "unix_review_time": lambda text: (
        int(text) if re.fullmatch(r"[+-]?[0-9]{1,18}", text) else None
    ),
    "helpful": lambda text: re.fullmatch(r"\[[0-9]{1,9}, [0-9]{1,9}\]", text),
    "categories": lambda text: parse_literal(text, list_of(list_of(is_text))),
    "sales_rank": lambda text: parse_literal(text, dict_of(is_int)),
    "related": lambda text: parse_literal(text, dict_of(list_of(is_text))),
}


def read_reference_records(data_dir, source):
    """Return the well-formed records (with raw ``cells`` and parsed ``values``) and the malformed records."""
    table, header = SOURCES[source]
    columns = header.split(",")
    loaded = []
    malformed = []
    for record in read_table_rows(data_dir, table):
        if record["csv_text"] in ("", header):
            continue
        cells = split(record["csv_text"])
        if cells is None or len(cells) != len(columns):
            malformed.append(record)
            continue
        raw_values = {
            name: None if text in NULL_MARKERS else text
            for name, text in zip(columns, cells)
        }
        values = {
            name: text and REFERENCE_PARSERS.get(name, str)(text)
            for name, text in raw_values.items()
        }
        loaded.append({**record, "cells": raw_values, "values": values})
    return loaded, malformed


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("column", "reader", "cells"),
    [
        ("categories", literals.lists_of_strings, CATEGORY_CELLS),
        ("sales_rank", literals.dict_of_integers, RANK_CELLS),
        ("related", literals.dict_of_string_lists, RELATED_CELLS),
    ],
)
def test_literal_parsers_match_python_reference(spark, column, reader, cells):
    prefixes = sorted({cell[:end] for cell in cells for end in range(len(cell) + 1)})
    value = reader(col("text"))
    parsed_df = create_local_df(
        spark, [{"text": text} for text in prefixes], "text string"
    ).select("text", value if column == "categories" else map_entries(value))
    assert_same_rows(
        parsed_df.collect(),
        [(text, REFERENCE_PARSERS[column](text)) for text in prefixes],
    )


def test_product_load_stores_typed_rows_and_quarantines_malformed_records(
    spark, data_dir, tmp_path
):
    loaded, malformed = read_reference_records(data_dir, "products")
    result_df = load_product_csv(spark, data_dir, tmp_path)
    assert_same_rows(
        result_df.collect(),
        [(row["record_id"], *row["values"].values()) for row in loaded],
    )
    table = StoredTable(spark, f"{tmp_path}/products")
    assert table.read().dtypes == [("record_id", "bigint"), *PRODUCTS.columns.items()]
    assert_same_rows(
        table.read("quarantine").collect(), [tuple(row.values()) for row in malformed]
    )


def test_review_load_is_idempotent(spark, awkward_dir, tmp_path):
    loaded, malformed = read_reference_records(awkward_dir, "reviews")
    for _ in range(2):
        load_review_csv(spark, awkward_dir, tmp_path)
    table = StoredTable(spark, f"{tmp_path}/reviews")
    assert (table.read().count(), table.read("quarantine").count()) == (
        len(loaded),
        len(malformed),
    )


def test_long_cells_are_not_truncated(spark, tmp_path):
    title = 'a "b", ' * 100_000
    ids = [f"Caf\xe9 {n}" for n in range(50_000)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        ["P1", title, "", "", "", "", ascii({"also_viewed": ids})]
    )
    (row,) = load_product_csv(
        spark, write_tables(tmp_path, product_csv=[(1, "a.csv", buffer.getvalue())])
    ).collect()
    assert (row.title, row.related[0].value) == (title, ids)


def test_csv_rejects_lists_malformed_records_and_unparseable_cells(spark, data_dir):
    expected = []
    for source in SOURCES:
        loaded, malformed = read_reference_records(data_dir, source)
        expected += [
            (source, r["record_id"], "*", r["file_name"], "malformed", r["csv_text"])
            for r in malformed
        ]
        expected += [
            (source, row["record_id"], name, row["file_name"], "unreadable", text)
            for row in loaded
            for name, text in row["cells"].items()
            if text is not None and row["values"][name] is None
        ]
    assert_same_rows(csv_rejects(spark, data_dir).collect(), expected)


def reference_audit(data_dir):
    loaded = {source: read_reference_records(data_dir, source)[0] for source in SOURCES}
    reviews, products = (
        [row["values"] for row in loaded[source]] for source in SOURCES
    )
    audit = {
        ("q1", f"{source}.{name}"): (
            100 * statistics.fmean(r["cells"][name] is None for r in rows)
            if rows
            else None
        )
        for source, rows in loaded.items()
        for name in SOURCES[source][1].split(",")[1:]
    }
    priced = [product for product in products if product["price"] is not None]
    pairs = [
        (review["overall"], product["price"])
        for review in reviews
        for product in priced
        if review["asin"] == product["asin"] is not None
        and review["overall"] is not None
    ]
    audit["q2", "correlation"] = statistics.correlation(*zip(*pairs)) if pairs else None
    aggregates = {
        "mean": statistics.fmean,
        "std": statistics.stdev,
        "50%": statistics.median,
        "min": min,
        "max": max,
    }
    for item, aggregate in aggregates.items():
        audit["q3", item] = (
            aggregate([product["price"] for product in priced]) if priced else None
        )
    paths = [
        product["categories"]
        for product in products
        if product["categories"] is not None
    ]
    audit |= Counter(("q4", path[0][0] if path and path[0] else "") for path in paths)
    catalog_asins = {product["asin"] for product in products} - {None}
    related_asins = {
        asin
        for product in products
        for _, ids in product["related"] or []
        for asin in ids
    }
    audit["q5", "unreviewed"] = int(
        bool(catalog_asins - {review["asin"] for review in reviews})
    )
    audit["q6", "dangling"] = int(bool(related_asins - catalog_asins))
    return audit


def test_audit_report_matches_python_reference(spark, data_dir, tmp_path):
    expected = reference_audit(data_dir)
    rounded = {
        key: None if value is None else float(np.round(value, 2))
        for key, value in expected.items()
    }
    report_df = catalog_audit_report(spark, data_dir, tmp_path)
    assert report_df.dtypes[2:] == [("value", "double"), ("rounded", "double")]
    assert_same_rows(
        report_df.collect(), [(*key, expected[key], rounded[key]) for key in expected]
    )

    saved = json.loads((tmp_path / "catalog_audit_report.json").read_text())
    assert list(saved) == ["q1", "q2", "q3", "q4", "q5", "q6"]
    assert saved["q1"]["products"]["price"] == rounded["q1", "products.price"]
    assert list(saved["q1"]["reviews"]) == REVIEW_HEADER.split(",")[1:]
    assert (saved["q2"], saved["q3"]["50%"]) == (
        rounded["q2", "correlation"],
        rounded["q3", "50%"],
    )
    assert saved["q4"] == {
        item: count for (section, item), count in expected.items() if section == "q4"
    }
    assert (saved["q5"], saved["q6"]) == (
        expected["q5", "unreviewed"],
        expected["q6", "dangling"],
    )


def test_audit_sets_no_flags_for_consistent_catalog(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        review_csv=[(1, "r.csv", "U1,P1,5,,1"), (2, "r.csv", "U1,,5,,1")],
        product_csv=[
            (1, "p.csv", "P1,,,,,,{'also_viewed': ['P1']}"),
            (2, "p.csv", ",,,,,,"),
        ],
    )
    flags_df = catalog_audit_report(spark, data_dir).where(
        col("section").isin("q5", "q6")
    )
    assert [row.value for row in flags_df.collect()] == [0, 0]


def test_saved_profile_report_rounds_half_to_even_and_is_overwritten(
    spark, awkward_dir, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        review_csv=[(1, "r.csv", "U1,P1,0.125,,"), (2, "r.csv", "U2,P1,0.375,,")],
    )
    reviewer_profile_report(spark, awkward_dir, tmp_path)
    reviewer_profile_report(spark, data_dir, tmp_path)
    saved = json.loads((tmp_path / "reviewer_profile_report.json").read_text())
    fields = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    assert saved["avg_ratings"] == dict(
        zip(fields, [2, 0.25, 0.18, 0.12, 0.19, 0.25, 0.31, 0.38])
    )
    assert saved["reviewing_since"] == dict.fromkeys(fields) | {"count": 0}


def write_csv(path, rows):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)


def test_loading_csv_files_matches_record_table(spark, sample_dir, tmp_path):
    loaded, _ = read_reference_records(sample_dir, "products")
    (tmp_path / "product_csv").mkdir()
    for name in {row["file_name"] for row in loaded}:
        texts = [row["csv_text"] for row in loaded if row["file_name"] == name]
        (tmp_path / "product_csv" / name).write_text(
            "\n".join([PRODUCT_HEADER, *texts, "too,short"]) + "\n"
        )
    result_df = (
        load_product_csv(spark, str(tmp_path), tmp_path / "out")
        .orderBy("record_id")
        .drop("record_id")
    )
    assert_same_rows(
        list(enumerate(result_df.collect())),
        [(n, [*r["values"].values()]) for n, r in enumerate(loaded)],
    )
    quarantine_df = StoredTable(spark, f"{tmp_path}/out/products").read("quarantine")
    assert {row.csv_text for row in quarantine_df.collect()} == {"too,short"}


def test_accepts_camel_case_reordered_and_extra_columns(spark, tmp_path):
    header = [
        "asin",
        "reviewText",
        "unixReviewTime",
        "reviewerID",
        "helpful",
        "overall",
    ]
    write_csv(
        tmp_path / "review_csv" / "a b.csv",
        [header, ["007", 'Good,\n"really"', "0", "U1", "[1, 2]", "NA"]],
    )
    (row,) = load_review_csv(spark, str(tmp_path)).drop("record_id").collect()
    assert row.asDict() == {
        "asin": "007",
        "review_text": 'Good,\n"really"',
        "unix_review_time": 0,
        "reviewer_id": "U1",
        "helpful_votes": 1,
        "total_votes": 2,
        "overall": None,
    }


def test_missing_required_column_raises(spark, tmp_path):
    write_csv(tmp_path / "review_csv" / "a.csv", [["asin", "overall"], ["P1", "5"]])
    with pytest.raises(InputError, match="reviewer_id"):
        read_review_records(spark, str(tmp_path))


def test_files_are_splittable_despite_multiline_cells_and_unclosed_quotes(
    spark, tmp_path
):
    texts = {
        "a.csv": [f"one {n}" for n in range(3000)],
        "b.csv": [f'two\r\n\n"{n}' for n in range(3000)],
    }
    for name, cells in texts.items():
        write_csv(tmp_path / name, [["text"], *[[cell] for cell in cells]])
    with (tmp_path / "a.csv").open("a") as file:
        file.write('"never closed\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        cells_df = (
            CsvRecords.from_files(spark, str(tmp_path), {})
            .cells()
            .withColumn("task", spark_partition_id())
        )
        rows = cells_df.orderBy("record_id").collect()
    assert [row.text for row in rows] == texts["a.csv"] + texts["b.csv"]
    assert (
        len({row.record_id for row in rows}) == 6000
        and len({row.task for row in rows[:3000]}) > 3
    )


def test_malformed_lines_do_not_affect_valid_records(spark, tmp_path):
    # The corruption is synthetic: two truncated records and two with misplaced quotes.
    valid = [
        f'U{n},P1,5,{"NA" if n < 50 else QUOTED_VOTES},{n}' for n in range(100)
    ] + ['"U\r\n100",P1,5,,100']
    malformed = ['U,P1,5,"[1, ', 'U,P1,4,"[2', 'U,5" nail,4,,1', 'U,"P"1,4,,1']
    lines = [
        REVIEW_HEADER,
        valid[0],
        malformed[0],
        *valid[1:30],
        malformed[1],
        *valid[30:70],
        *malformed[2:],
        *valid[70:],
    ]
    (tmp_path / "review_csv").mkdir()
    (tmp_path / "review_csv/a.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    loaded = (
        load_review_csv(spark, str(tmp_path), tmp_path / "out")
        .orderBy("record_id")
        .collect()
    )
    assert [row.unix_review_time for row in loaded] == list(range(101)) and loaded[
        -1
    ].reviewer_id == "U\r\n100"
    quarantine_df = StoredTable(spark, f"{tmp_path}/out/reviews").read("quarantine")
    assert [row[1:] for row in sorted(quarantine_df.collect())] == [
        ("a.csv", text) for text in malformed
    ]


def test_quote_only_line_is_assigned_to_one_record(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [["text"], ["\n"], ["plain"], ["\n"], ["\nx\n"]])
    cells = (
        CsvRecords.from_files(spark, f"{tmp_path}/*.csv", {})
        .cells()
        .orderBy("record_id")
        .collect()
    )
    assert [(row.file_name, row.text) for row in cells] == [
        ("a.csv", text) for text in ("\n", "plain", "\n", "\nx\n")
    ]


def test_cells_with_trailing_newline_do_not_cause_partition_skew(spark, tmp_path):
    texts = [f"text {n}\n" for n in range(2000)]
    write_csv(
        tmp_path / "a.csv",
        [["text", "stars", "year"], *[[text, 5, 2014] for text in texts]],
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        cells_df = (
            CsvRecords.from_files(spark, str(tmp_path), {})
            .cells()
            .withColumn("task", spark_partition_id())
        )
        rows = sorted(cells_df.collect())
    assert [row.text for row in rows] == texts
    max_partition_rows = max(Counter(row.task for row in rows).values())
    assert max_partition_rows < len(texts) / 4


def test_long_runs_of_ambiguous_record_boundaries_resolve_across_partitions(
    spark, tmp_path, without_broadcast
):
    texts = [
        text
        for length in (1, 2, 301, 3, 100)
        for text in ["\n"] * length + ["plain\ntext"]
    ]
    for name in ("a.csv", "b.csv"):
        write_csv(tmp_path / name, [["text"], *[[text] for text in texts]])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = sorted(CsvRecords.from_files(spark, str(tmp_path), {}).cells().collect())
    assert [row.text for row in rows] == texts * 2


def test_upsert_keeps_latest_version_and_ignores_replayed_files(spark, tmp_path):
    def upsert_file(batch_dir, name, *titles):
        rows = [["P1", title, "", "", "", "", ""] for title in titles]
        (tmp_path / batch_dir).mkdir()
        write_csv(
            tmp_path / batch_dir / "product_csv" / name,
            [PRODUCT_HEADER.split(","), *rows],
        )
        return (
            upsert_catalog(spark, str(tmp_path / batch_dir), tmp_path / "out")
            .select("title", "versions")
            .collect()
        )

    assert upsert_file("z 1+", "2024-01.csv", "oldest", "old") == [("old", 2)]
    assert upsert_file("y", "2024-02.csv", "new") == [("new", 3)]
    assert upsert_file("x", "2024-01.csv", "oldest", "old") == [("new", 3)]


def test_mismatched_headers_raise(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [["x", "y"], [1, 2]])
    write_csv(tmp_path / "b.csv", [["y", "x"], [2, 1]])
    with pytest.raises(InputError, match="different headers"):
        CsvRecords.from_files(spark, str(tmp_path), {})


def test_accepts_unnamed_leading_index_column(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [["", "x.y"], [0, "a"]])
    assert CsvRecords.from_files(spark, str(tmp_path), {}).cells().select(
        "_c0", "x_y"
    ).collect() == [("0", "a")]


def test_column_types_are_inferred_unless_specified(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,name,brand,part\n1,1,1,0042,1\nNA,2.5,b,7,?\n")
    path_args = [
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(
        [
            "load_csv_inferred",
            *path_args,
            "--csv",
            f"stock={tmp_path}/a.csv",
            "--types",
            "part=double",
        ]
    )
    df = StoredTable(spark, f"{tmp_path}/out/stock_inferred").read().drop("record_id")
    assert dict(df.dtypes) == {
        "n": "bigint",
        "x": "double",
        "name": "string",
        "brand": "string",
        "part_": "double",
    }
    assert_same_rows(
        df.collect(), [(1, 1.0, "1", "0042", 1.0), (None, 2.5, "b", "7", None)]
    )


def test_inferred_load_casts_each_cell_to_its_column_type(spark, data_dir):
    parsers = {
        "bigint": REFERENCE_PARSERS["unix_review_time"],
        "double": decimal,
        "string": str,
    }
    expected = []
    for source, (_, header) in SOURCES.items():
        loaded, _ = read_reference_records(data_dir, source)
        for name in header.split(","):
            texts = [row["cells"][name] for row in loaded]
            valid_types = [
                dtype
                for dtype, parse in parsers.items()
                if all(parse(t) is not None for t in texts if t)
            ]
            column_type = valid_types[0] if any(texts) and name != "brand" else "string"
            for row, text in zip(loaded, texts):
                values = [
                    parse(text) if text and dtype == column_type else None
                    for dtype, parse in parsers.items()
                ]
                expected.append((source, row["record_id"], name, column_type, *values))
    assert_same_rows(load_csv_inferred(spark, data_dir).collect(), expected)
