"""Test that streaming results match batch results for any ordering and batching, including across restarts."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwise.plans.loading import load_review_csv
from shelfwise.plans.models import tree_predictions
from shelfwise.sources.inputs import InputError
from shelfwise.sources.stored import StoredTable
from shelfwise.streaming import jobs
from tests.made_up import make_edge_case_tables, write_tables
from tests.support import assert_matches_sql, assert_same_rows


def write_initial_batch(folder, table_name):
    """Write all tables, holding out a random half of `table_name`; return the data directory and held-out rows."""
    tables = make_edge_case_tables()
    shuffled_rows = random.Random(9).sample(tables[table_name], len(tables[table_name]))
    return (
        write_tables(folder, **(tables | {table_name: shuffled_rows[::2]})),
        shuffled_rows[1::2],
    )


def delete_last_commit(table_dir):
    """Delete the latest checkpoint commit to simulate a crash after writing a batch but before committing it."""
    commits_dir = table_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def test_ingest_writes_each_record_exactly_once(spark, tmp_path):
    (data_dir, remaining_rows), output_dir = (
        write_initial_batch(tmp_path, "review_csv"),
        tmp_path / "out",
    )
    jobs.stream_review_ingest(spark, data_dir, output_dir)
    delete_last_commit(output_dir / "ingested_reviews")
    write_tables(tmp_path, review_csv=remaining_rows)
    assert_matches_sql(
        jobs.stream_review_ingest(spark, data_dir, output_dir),
        "stream_review_ingest",
        data_dir,
    )

    load_review_csv(spark, data_dir, output_dir)
    ingested_df = spark.read.parquet(f"{output_dir}/ingested_reviews/table")
    for part in ("rows", "quarantine"):
        batch_df = StoredTable(spark, f"{output_dir}/reviews").read(part)
        assert_same_rows(
            ingested_df.where(ingested_df.part == part)
            .select(batch_df.columns)
            .collect(),
            batch_df.collect(),
        )


def test_scoring_reuses_model_and_scores_each_example_exactly_once(spark, tmp_path):
    (data_dir, remaining_rows), output_dir = (
        write_initial_batch(tmp_path, "rating_test"),
        tmp_path / "out",
    )
    jobs.stream_tree_scoring(spark, data_dir, output_dir)
    delete_last_commit(output_dir / "scored_examples")
    write_tables(tmp_path, rating_test=remaining_rows)
    expected = tree_predictions(spark, data_dir).collect()
    write_tables(
        tmp_path, rating_train=[(1000 + i, [0.0] * 12, 99.0) for i in range(50)]
    )
    assert_same_rows(
        jobs.stream_tree_scoring(spark, data_dir, output_dir).collect(), expected
    )


def test_scoring_returns_null_prediction_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, rating_train=[], rating_test=[(1, [0.0] * 12, 5.0)]
    )
    assert jobs.stream_tree_scoring(spark, data_dir).collect() == [(1, False, None)]


def test_streams_start_with_empty_source_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path, products=[{"asin": "P1"}])
    write_tables(tmp_path, files=0, reviews=[], review_csv=[])
    assert jobs.stream_product_ratings(spark, data_dir).collect() == [
        ("P1", None, None)
    ]
    assert jobs.stream_review_ingest(spark, data_dir).isEmpty()


def test_stream_rejects_missing_columns_instead_of_reading_nulls(spark, tmp_path):
    spark.range(1).toDF("reviewerID").write.parquet(f"{tmp_path}/reviews.parquet")
    with pytest.raises(InputError, match="reviewer_id"):
        jobs.stream_reviewer_profile(spark, tmp_path)


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path, reviews=[("U1", "P1", 1.0, None, None)])
    versions_dir = tmp_path / "out" / "current_reviewer_profiles" / "_versions"

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while (
            len(list(versions_dir.glob("*.json"))) < count
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_reviewer_profile,
            spark,
            data_dir,
            tmp_path / "out",
            "200 milliseconds",
        )
        wait_for_batches(1)
        staging_dir = tmp_path / "arrival"
        write_tables(staging_dir, reviews=[("U1", "P2", 3.0, None, None)])
        next(staging_dir.rglob("*/*.parquet")).rename(
            tmp_path / "reviews.parquet" / "later.parquet"
        )
        wait_for_batches(2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert future.result().collect() == [("U1", 2, 2.0, None, 0, 0)]
