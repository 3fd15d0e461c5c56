"""Tests for category encoding and PCA, compared against NumPy eigenvalues and a Spark ML pipeline."""

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, OneHotEncoder, StringIndexer
from pyspark.ml.linalg import SparseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql.functions import col, floor, sqrt, when

from shelfwise.operators.encoding import CategoryDictionary
from shelfwise.plans.encoding import (
    category_encoding_report,
    category_pca,
    category_pca_variance,
)
from shelfwise.sources.inputs import PROCESSED_PRODUCTS
from tests.made_up import write_tables
from tests.support import assert_same_rows, session_settings, read_table_rows

CATEGORY_COUNT_CASES = {
    "ties": [9, 5, 5, 5, 2, 2, 1],
    "all equal": [3] * 20,
    "one category": [4],
    "two rows": [1, 1],
}


def write_products_with_category_counts(folder, counts):
    rows = [
        {"category": f"C{index}"}
        for index, count in enumerate(counts)
        for _ in range(count)
    ]
    return write_tables(folder, products_processed=[*rows, {}])


@pytest.fixture(params=["sample_dir", "awkward_dir", *CATEGORY_COUNT_CASES])
def data_dir(request, tmp_path):
    if request.param in CATEGORY_COUNT_CASES:
        return write_products_with_category_counts(
            tmp_path, CATEGORY_COUNT_CASES[request.param]
        )
    return request.getfixturevalue(request.param)


def test_principal_components_are_leading_eigenvectors(spark, data_dir):
    counts = Counter(
        row["category"] for row in read_table_rows(data_dir, "products_processed")
    )
    del counts[None]
    categories = sorted(counts, key=lambda name: (-counts[name], name))
    one_hot = np.repeat(
        np.eye(len(categories)), [counts[name] for name in categories], axis=0
    )
    covariance = np.atleast_2d(np.cov(one_hot.T))
    eigenvalues = np.linalg.eigvalsh(covariance)[::-1]

    rows = category_pca(spark, data_dir).collect()
    assert Counter((row.category, row.category_index) for row in rows) == {
        (name, index): counts[name] for index, name in enumerate(categories)
    }
    encodings = sorted({(row.category_index, *row.category_pca) for row in rows})
    vectors = np.array(encodings)[:, 1:]
    assert vectors.shape == (len(categories), min(15, len(categories)))
    np.testing.assert_allclose(
        vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-10
    )
    np.testing.assert_allclose(
        covariance @ vectors, vectors * eigenvalues[:15], atol=1e-10
    )

    explained_variance = eigenvalues[: min(15, len(categories) - 1)]
    variance_ratios = explained_variance / eigenvalues.sum()
    expected = list(
        zip(range(1, 16), explained_variance, variance_ratios, variance_ratios.cumsum())
    )
    assert_same_rows(category_pca_variance(spark, data_dir).collect(), expected)

    expected_report = (
        len(one_hot),
        list(one_hot.mean(axis=0)),
        list((one_hot @ vectors).mean(axis=0)),
    )
    assert_same_rows(
        category_encoding_report(spark, data_dir).collect(), [expected_report]
    )


@pytest.mark.parametrize(("counts", "shares"), [([], []), ([1], [1.0])])
def test_pca_has_no_components_with_fewer_than_two_rows(
    spark, tmp_path, counts, shares
):
    data_dir = write_products_with_category_counts(tmp_path, counts)
    assert [row.category_pca for row in category_pca(spark, data_dir).collect()] == [
        []
    ] * len(counts)
    assert category_pca_variance(spark, data_dir).isEmpty()
    category_encoding_report(spark, data_dir, tmp_path)
    saved = json.loads((tmp_path / "category_encoding_report.json").read_text())
    assert saved == {
        "count_total": len(counts),
        "mean_vector_one_hot": shares,
        "mean_vector_pca": [],
    }


def test_encoding_report_matches_spark_ml_pipeline(spark, large_dir):
    products_df = PROCESSED_PRODUCTS.read(spark, large_dir).where(col("category") != "")
    stages = [
        StringIndexer(inputCol="category", outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="one_hot", dropLast=False),
        PCA(inputCol="one_hot", outputCol="reduced", k=15),
    ]
    encoded_df = Pipeline(stages=stages).fit(products_df).transform(products_df)
    one_hot, reduced = encoded_df.select(
        [Summarizer.mean(col(name)) for name in ("one_hot", "reduced")]
    ).first()
    report = CategoryDictionary.fit(products_df).mean_vectors().first()
    np.testing.assert_allclose(report.mean_vector_one_hot, one_hot, atol=1e-9)
    np.testing.assert_allclose(
        np.abs(report.mean_vector_pca), np.abs(reduced), atol=1e-9
    )


def test_pca_scales_beyond_covariance_matrix_size_limit(spark):
    category_id = when(col("id") % 3 == 0, floor(sqrt("id"))).otherwise(col("id"))
    products_df = spark.range(150_000).select(
        category_id.cast("string").alias("category")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        dictionary = CategoryDictionary.fit(products_df)
    entries = dictionary.entries.toPandas().sort_values(
        ["product_count", "category"], ascending=[False, True]
    )
    assert dictionary.size > 100_000 and list(entries.category_index) == list(
        range(dictionary.size)
    )
    encoded_df = dictionary.encode(dictionary.entries.select("category"))
    vectors = np.array(encoded_df.select("category_pca").toArrow()[0].to_pylist())
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(15), atol=1e-9)


def test_one_hot_encoding_supports_sparse_vectors(spark, tmp_path):
    products_df = PROCESSED_PRODUCTS.read(
        spark, write_products_with_category_counts(tmp_path, [1, 2])
    )
    encoded_df = CategoryDictionary.fit(products_df).encode(
        products_df, keep_unknown=True, sparse=True
    )
    vectors = dict(encoded_df.select("category", "category_one_hot").collect())
    assert vectors == {
        "C1": SparseVector(2, {0: 1.0}),
        "C0": SparseVector(2, {1: 1.0}),
        None: None,
    }
