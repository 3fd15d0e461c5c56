"""Tests for stored tables, reports and merge jobs, covering idempotency and crash recovery."""

import json
import math
from itertools import count
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, map_entries

from shelfwise.operators.audit import PRICE_ITEMS, build_audit_document
from shelfwise.operators.deliveries import StoredCatalog
from shelfwise.operators.ratings import StoredRatings
from shelfwise.plans import features
from shelfwise.plans.loading import upsert_catalog
from shelfwise.plans.report_run import run_report_tasks
from shelfwise.sources import files
from shelfwise.sources.csv_records import read_product_records
from shelfwise.sources.inputs import REVIEWS, InputError
from shelfwise.sources.local import create_local_df
from shelfwise.sources.outputs import MAX_REPORT_ROWS, OutputFolder
from shelfwise.sources.stored import Batch, KeyedTable, StoredModel, StoredTable
from shelfwise.sources.workspace import (
    SHARED_FOLDER_SETTING,
    ScratchTable,
    scratch_scope,
    get_shared_folder,
)
from tests.made_up import write_tables
from tests.support import assert_matches_sql, assert_same_rows


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedCrash


def ids(df):
    return sorted(row.id for row in df.collect())


def test_table_replace_does_not_affect_existing_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    versions = [table.replace(spark.range(size)) for size in range(5)]
    assert [ids(version) for version in versions] == [
        list(range(size)) for size in range(5)
    ]
    assert ids(table.read()) == [0, 1, 2, 3]
    unused = table.unused_folders()
    assert len(unused) == 4 and not any(
        folder in path for folder in unused for path in table.read().inputFiles()
    )


def test_failed_or_rejected_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), expected_rows=2)
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(0, 9, 1, 1).where(assert_true(col("id") < 8, "lost").isNull())
        )
    with pytest.raises(ValueError, match="3 rows instead of 4"):
        table.replace(spark.range(3), expected_rows=4)
    assert ids(table.read()) == [0, 1]


def test_partially_saved_model_is_not_published(spark, tmp_path):
    stored_model = StoredModel(spark, str(tmp_path))
    with stored_model.replace() as committed_dir:
        files.write_json(spark, f"{committed_dir}/model.json", {})
    with pytest.raises(SimulatedCrash), stored_model.replace():
        stop()
    assert stored_model.folder() == committed_dir


def test_keyed_table_upsert_is_idempotent_and_does_not_rewrite_large_segments(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        fan_in=2,
    )
    files_after_batch = {}
    for batch_id in (0, 1, 1, 2, 0, 3, 4, 5):
        table.upsert(
            spark.range(0, batch_id + 1, 1, 1).withColumn("n", lit(1).cast("bigint")),
            Batch("s", batch_id),
        )
        files_after_batch[batch_id] = set(table.read().inputFiles())
    assert_same_rows(table.read().collect(), [(key, 6 - key) for key in range(6)])
    assert (
        len(files_after_batch[5]) == 2 and files_after_batch[3] < files_after_batch[5]
    )


def test_save_report_overwrites_and_preserves_null_fields(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    assert output.load_report("r") is None
    output.save_report("r", spark.range(1))
    row = {"text": "Café", "nothing": None, "numbers": [1.5, math.inf]}
    result = output.save_report(
        "r",
        create_local_df(
            spark, [row], "text string, nothing int, numbers array<double>"
        ),
    )
    assert result.first().asDict() == row
    assert output.load_report("r") == row | {"numbers": [1.5, None]}
    assert [path.name for path in tmp_path.iterdir()] == ["r.json"]


def test_streamed_json_matches_json_dumps(spark, tmp_path):
    content = {'a "b"\n': [1, {"c": "é\n"}, []], "empty": {}, 7: {"deep": {"er": None}}}
    files.write_json(
        spark, f"{tmp_path}/r.json", iter({**content, "empty": iter(())}.items())
    )
    assert (tmp_path / "r.json").read_text() == json.dumps(
        content, ensure_ascii=False, indent=2
    )


def test_interrupted_write_preserves_previous_document(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.save_document("r", {"part": iter([("a", math.nan)])})
    with pytest.raises(SimulatedCrash):
        output.save_document(
            "r",
            {"part": ((str(n), n < files.CHUNKS_PER_WRITE or stop()) for n in count())},
        )
    assert output.load_report("r") == {"part": {"a": None}}
    assert [path.name for path in tmp_path.iterdir()] == ["r.json"]


def test_audit_categories_can_exceed_report_row_limit(spark, tmp_path):
    items = [
        ("q2", "correlation"),
        *(("q3", item) for item in PRICE_ITEMS),
        ("q5", "unreviewed"),
        ("q6", "dangling"),
    ]
    rows = [
        {"section": section, "item": item, "rounded": 0.0} for section, item in items
    ]
    categories = spark.range(MAX_REPORT_ROWS + 1).selectExpr(
        "'q4'", "string(id)", "double(id)"
    )
    audit = create_local_df(
        spark, rows, "section string, item string, rounded double"
    ).union(categories)
    output = OutputFolder(spark, str(tmp_path))
    output.save_document("audit", build_audit_document(audit))
    assert list(output.load_report("audit")["q4"].items()) == sorted(
        (str(n), n) for n in range(MAX_REPORT_ROWS + 1)
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    table = ScratchTable(spark.range(5), total=F.sum("id"))
    assert (table.row_count, table.metrics["total"]) == (5, 10)
    paths = table.rows.inputFiles()
    assert all(spark.conf.get(SHARED_FOLDER_SETTING) in path for path in paths)
    table.discard()
    assert not any(files.exists(spark, path) for path in paths)


def test_job_with_stored_result_cleans_up_its_scratch_tables(spark, awkward_dir):
    existing = ScratchTable(spark.range(1))
    names_before = set(files.list_names(spark, get_shared_folder(spark)))
    with scratch_scope():
        retained = ScratchTable(spark.range(2)).outlive_scope()
    vectors = features.product_feature_vectors(spark, awkward_dir)
    remaining = [
        name
        for name in set(files.list_names(spark, get_shared_folder(spark)))
        - names_before
        if name.startswith("scratch")
    ]
    assert len(remaining) == 1 and (
        existing.rows.count(),
        retained.rows.count(),
        vectors.count(),
    ) == (1, 2, 300)


def test_shared_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_catalog_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    catalog = StoredCatalog(spark, f"{tmp_path}/catalog")
    records = read_product_records(spark, awkward_dir)
    catalog.table.fan_in = 2
    catalog.merge(records.where(col("file_name") == "part_2.csv"))
    count_before = catalog.read().count()
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(files, "write_json", stop)
        catalog.merge(records)
    assert catalog.read().count() == count_before
    catalog.merge(records.where(col("file_name") != "part_1.csv"))
    catalog.merge(records)
    assert_matches_sql(
        upsert_catalog(spark, awkward_dir, tmp_path), "upsert_catalog", awkward_dir
    )

    nested_cols = [
        "record_id",
        "categories",
        map_entries("sales_rank"),
        map_entries("related"),
    ]
    expected = records.typed().join(catalog.read(), "record_id", "left_semi")
    assert_same_rows(
        catalog.read().select(nested_cols).collect(),
        expected.select(nested_cols).collect(),
    )


def test_ratings_merge_is_incremental_and_idempotent(spark, tmp_path, monkeypatch):
    def make_reviews(*ratings):
        return create_local_df(
            spark,
            [{"asin": asin, "overall": rating} for asin, rating in ratings],
            REVIEWS.schema,
        )

    store = StoredRatings(spark, str(tmp_path))
    batch = make_reviews(("B", 5.0), ("B", None), ("C", None))
    store.merge(make_reviews(("A", 1.0), ("B", 2.0)), "first")
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(files, "write_json", stop)
        store.merge(batch, "second")
    assert_same_rows(
        store.read().collect(), [("A", 1.0, 1, "inserted"), ("B", 2.0, 1, "inserted")]
    )
    for _ in range(2):
        store.merge(batch, "second")
        expected = [
            ("A", 1.0, 1, "unchanged"),
            ("B", 3.5, 3, "updated"),
            ("C", None, 1, "inserted"),
        ]
        assert_same_rows(store.read().collect(), expected)


def test_ratings_merge_accepts_new_batch_and_rejects_modified_batch(spark, tmp_path):
    def run_merge(input_dir, batch=None):
        return features.merge_product_ratings(
            spark, input_dir, tmp_path / "out", batch
        ).collect()

    initial_dir = write_tables(
        tmp_path / "first",
        reviews=[("U", "A", 1.0, None, 0), ("U", "B", 2.0, None, None)],
    )
    incremental_dir = write_tables(
        tmp_path / "later", reviews=[("U", "A", 4.0, None, 5), ("U", "C", 5.0, None, 5)]
    )
    run_merge(initial_dir)
    expected = [
        ("A", 2.5, 2, "updated"),
        ("B", 2.0, 1, "unchanged"),
        ("C", 5.0, 1, "inserted"),
    ]
    for _ in range(2):
        assert_same_rows(run_merge(incremental_dir, "2024-02"), expected)
    write_tables(tmp_path / "first", reviews=[("U", "D", 3.0, None, None)])
    with pytest.raises(InputError, match="from 2018"):
        run_merge(initial_dir)


def test_keyed_table_compacts_to_plain_parquet_and_deletes_only_its_own_segments(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), lambda df: df.distinct())

    open_table().upsert(spark.range(2))
    other_writer_path = open_table().compact()
    table = open_table()
    table.upsert(spark.range(3))
    assert ids(spark.read.parquet(table.compact())) == [0, 1, 2]
    table.free_replaced(keep_versions=2)
    assert len(table.unused_folders()) == 2
    table.free_replaced(keep_versions=1)
    assert [f"{folder}/part=rows" for folder in table.unused_folders()] == [
        other_writer_path
    ] and ids(table.read()) == [0, 1, 2]


def test_interrupted_report_run_reruns_only_incomplete_tasks(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(features, "impute_report", stop)
        run_report_tasks(spark, awkward_dir, tmp_path, words=["gear"])
    # Simulate a truncated report file.
    (tmp_path / "flatten_catalog_report.json").write_text('{"count_total": 1')
    mtimes = {path.stem: path.stat().st_mtime_ns for path in tmp_path.glob("*.json")}

    assert_matches_sql(
        run_report_tasks(spark, awkward_dir, tmp_path), "run_report_tasks", awkward_dir
    )

    rewritten = {
        path.stem
        for path in tmp_path.glob("*.json")
        if path.stat().st_mtime_ns != mtimes.get(path.stem)
    }
    assert rewritten == {"impute_report", "flatten_catalog_report"}
    assert json.loads((tmp_path / "title_embedding_report.json").read_text())[
        "query_words"
    ] == ["gear"]


def test_report_run_validates_all_inputs_before_running_tasks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, reviews=[], products=[], products_processed=[], rating_train=[]
    )
    spark.range(1).selectExpr("id AS example_id", "'x' AS features").write.parquet(
        f"{data_dir}/rating_test.parquet"
    )
    with pytest.raises(
        InputError,
        match="features is string, not array<double>; column overall is absent",
    ):
        run_report_tasks(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
