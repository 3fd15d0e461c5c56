"""Test word vectors, title vectors and nearest-neighbour search against brute-force NumPy references."""

import json
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.operators.embeddings import EmbeddingSettings, WordVectors
from shelfwise.operators.neighbour_tasks import fit_cell_centroids, find_cells_to_probe
from shelfwise.operators.neighbours import (
    SearchSettings,
    all_exact_neighbours,
    approximate_neighbours,
    exact_neighbours,
)
from shelfwise.plans.titles import (
    reuse_word_vectors,
    similar_products,
    title_embedding_report,
    title_tokens,
    title_vectors,
    title_vocabulary,
    word_synonyms,
)
from shelfwise.sources.inputs import PROCESSED_PRODUCTS
from shelfwise.sources.local import create_local_df
from shelfwise.sources.stored import StoredTable
from tests.made_up import write_tables
from tests.support import assert_same_rows, recorded_stages, read_table_rows


@pytest.fixture(
    params=["sample_dir", "awkward_dir", "empty_dir", "no word", "one word"]
)
def data_dir(request, tmp_path):
    titles = {
        "no word": ["Red gear", None],
        "one word": ["red " * 99 + "RED", "gear"],
    }.get(request.param)
    if titles:
        return write_tables(
            tmp_path,
            products_processed=[
                (f"P{i}", title, "C") for i, title in enumerate(titles)
            ],
        )
    return request.getfixturevalue(request.param)


def reference_tokens(title):
    return (title or "unknown").lower().split(" ")


def reference_vocabulary(data_dir):
    counts = Counter(
        token
        for row in read_table_rows(data_dir, "products_processed")
        for token in reference_tokens(row["title"])
    )
    return {
        word: i
        for i, word in enumerate(word for word, count in counts.items() if count >= 100)
    }


def assert_consistent_mean_embeddings(token_lists, vectors, vocabulary):
    weights = np.zeros((len(token_lists), len(vocabulary)))
    for row, tokens in enumerate(token_lists):
        for word in filter(vocabulary.__contains__, tokens):
            weights[row, vocabulary[word]] += 1 / len(tokens)
    vectors = np.reshape(vectors, (len(token_lists), 16))
    np.testing.assert_allclose(
        weights @ np.linalg.lstsq(weights, vectors)[0], vectors, atol=1e-6
    )
    assert list(vectors.any(axis=1)) == list(weights.any(axis=1))


def recall(ids, vectors, neighbours, similarities):
    """Validate the neighbour lists and their cosine similarities, and return recall against the exact top k."""
    k = min(10, len(ids) - 1)
    assert all(
        len(set(neighbour_ids) - {query_id}) == len(neighbour_ids) == k
        for query_id, neighbour_ids in zip(ids, neighbours)
    )
    if k < 1:
        return 1.0
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -2)
    index_by_id = {item_id: i for i, item_id in enumerate(ids)}
    neighbour_cosines = np.take_along_axis(
        cosines,
        np.array([[index_by_id[item_id] for item_id in row] for row in neighbours]),
        axis=1,
    )
    np.testing.assert_allclose(similarities, neighbour_cosines, atol=1e-5)
    assert (np.diff(similarities) <= 0).all() and np.abs(similarities).max() <= 1
    return (neighbour_cosines >= np.partition(cosines, -k)[:, [-k]] - 1e-5).mean()


@pytest.fixture
def turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    yield
    locale.setDefault(original_locale)


def test_tokenization_is_locale_independent_and_preserves_long_titles(
    spark, tmp_path, turkish_locale
):
    titles = ["İI ΟΔΟΣ ẞ", "A B\tC  D ", "Word " * 5000]
    data_dir = write_tables(
        tmp_path, products_processed=[(None, title, None) for title in titles]
    )
    assert_same_rows(
        title_tokens(spark, data_dir).collect(),
        [(None, reference_tokens(title)) for title in titles],
    )


def test_title_vectors_are_means_over_all_tokens(spark, data_dir):
    vocabulary = reference_vocabulary(data_dir)
    rows = title_vectors(spark, data_dir).collect()
    expected = [
        (
            row["asin"],
            row["title"],
            len(reference_tokens(row["title"])),
            sum(word in vocabulary for word in reference_tokens(row["title"])),
        )
        for row in read_table_rows(data_dir, "products_processed")
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_consistent_mean_embeddings(
        [reference_tokens(r.title) for r in rows],
        [r.title_vector for r in rows],
        vocabulary,
    )


def test_synonyms_are_exact_nearest_neighbours(spark, data_dir, tmp_path):
    result = word_synonyms(spark, data_dir, tmp_path).toArrow().to_pydict()
    assert sorted(result["word"]) == sorted(reference_vocabulary(data_dir))
    assert result["synonym_count"] == list(map(len, result["synonyms"]))
    assert (
        recall(
            result["word"], result["vector"], result["synonyms"], result["similarities"]
        )
        == 1
    )
    saved_df = StoredTable(spark, f"{tmp_path}/word_vectors").read()
    assert_same_rows(saved_df.collect(), list(zip(result["word"], result["vector"])))


def test_similar_products_meet_recall_threshold(spark, data_dir):
    vocabulary = reference_vocabulary(data_dir)
    tokens_by_asin = defaultdict(list)
    for row in read_table_rows(data_dir, "products_processed"):
        tokens_by_asin[row["asin"]] += reference_tokens(row["title"])
    result = similar_products(spark, data_dir).toArrow().to_pydict()
    assert sorted(result["asin"]) == sorted(
        asin
        for asin in tokens_by_asin
        if asin is not None and vocabulary.keys() & tokens_by_asin[asin]
    )
    assert result["neighbour_count"] == list(map(len, result["neighbours"]))
    assert_consistent_mean_embeddings(
        [tokens_by_asin[asin] for asin in result["asin"]],
        result["title_vector"],
        vocabulary,
    )
    assert (
        recall(
            result["asin"],
            result["title_vector"],
            result["neighbours"],
            result["similarities"],
        )
        >= 0.9
    )


def test_embedding_report_covers_every_query_word(spark, data_dir, tmp_path):
    vocabulary = reference_vocabulary(data_dir)
    title_count = len(read_table_rows(data_dir, "products_processed"))
    query_words = ["red", "gear", "no such word"]
    rows_by_word = {
        row.query_word: row
        for row in title_embedding_report(
            spark, data_dir, tmp_path, query_words
        ).collect()
    }
    report = json.loads((tmp_path / "title_embedding_report.json").read_text())
    assert (report["count_total"], report["size_vocabulary"]) == (
        title_count,
        len(vocabulary),
    )
    for i, word in enumerate(query_words):
        row, synonym_count = rows_by_word.pop(word), (
            min(10, len(vocabulary) - 1) if word in vocabulary else 0
        )
        assert row[1:4] == (title_count, len(vocabulary), synonym_count)
        assert (
            len((vocabulary.keys() - {word}) & set(row.synonyms))
            == len(row.synonyms)
            == synonym_count
        )
        assert report[f"word_{i}_synonyms"] == [
            list(pair) for pair in zip(row.synonyms, row.similarities)
        ]
    assert not rows_by_word


def test_embedding_report_counts_vectors_without_scanning_output(
    spark, large_dir, tmp_path
):
    with recorded_stages(spark) as stages:
        vector_count = (
            title_embedding_report(spark, large_dir, tmp_path).first().count_total
        )
    assert (
        vector_count == StoredTable(spark, f"{tmp_path}/title_vectors").read().count()
    )
    scan_count = sum(stage.inputRecords() for stage in stages) // vector_count
    assert scan_count == 3, "one each to find the words, to train and to embed"


def test_word_vectors_capture_semantic_similarity(spark, large_dir):
    category_counts = defaultdict(Counter)
    for row in read_table_rows(large_dir, "products_processed"):
        for word in reference_tokens(row["title"]):
            category_counts[word][row["category"]] += 1
    synonyms = {
        row.word: row.synonyms for row in word_synonyms(spark, large_dir).collect()
    }
    top_category = {
        word: category_counts[word].most_common(1)[0][0] for word in synonyms
    }
    synonym_match_rate = np.mean(
        [
            top_category[word] == top_category[other]
            for word in top_category
            for other in synonyms[word]
        ]
    )
    baseline_match_rate = np.mean(
        [
            top_category[word] == top_category[other]
            for word in top_category
            for other in top_category
            if other != word
        ]
    )
    assert synonym_match_rate >= 2 * baseline_match_rate
    assert (
        sum(
            bool(re.fullmatch("black|white|blue|green|grey|pink|yellow", word))
            for word in synonyms["red"]
        )
        >= 4
    )


def test_model_matches_vocabulary_and_join_fallback_matches_broadcast(
    spark, sample_dir, monkeypatch
):
    titles_df = PROCESSED_PRODUCTS.read(spark, sample_dir)
    model = WordVectors.fit(titles_df, EmbeddingSettings(partitions=2))
    assert_same_rows(
        model.table.select("word").collect(),
        title_vocabulary(spark, sample_dir).select("word").collect(),
    )
    broadcast_result_df = model.embed_titles(titles_df)
    assert not re.search(
        "Exchange|Sort",
        broadcast_result_df._jdf.queryExecution().executedPlan().toString(),
    )
    monkeypatch.setattr("shelfwise.operators.embeddings.MAX_BROADCAST_NUMBERS", 0)
    assert_same_rows(
        model.embed_titles(titles_df).collect(), broadcast_result_df.collect()
    )


def test_saved_vectors_embed_another_catalog_without_retraining(
    spark, data_dir, tmp_path, monkeypatch
):
    vectors = {
        row.word: row.vector
        for row in word_synonyms(spark, data_dir, tmp_path / "model").collect()
    }
    monkeypatch.setattr(WordVectors, "fit", None)
    titles = ["Red  GEAR", "Red  GEAR", "red  gear", "never seen", "", None]
    other_data_dir = write_tables(
        tmp_path / "other", products=[{"title": title} for title in titles]
    )
    rows = reuse_word_vectors(
        spark, other_data_dir, tmp_path / "model", words=["red", "no such word"]
    ).collect()

    def cosine_to_red(word):
        return (
            np.dot(vectors[word], vectors["red"])
            / np.linalg.norm(vectors[word])
            / np.linalg.norm(vectors["red"])
        )

    expected_synonyms = (
        {"red": sorted(vectors.keys() - {"red"}, key=cosine_to_red, reverse=True)[:10]}
        if "red" in vectors
        else {}
    )
    expected = [
        ("word", word, 1, vector, expected_synonyms.get(word, []))
        for word, vector in vectors.items()
    ]
    for title in {title or "unknown" for title in titles}:
        mean_vector = np.mean(
            [vectors.get(word, np.zeros(16)) for word in reference_tokens(title)],
            axis=0,
        )
        expected.append(
            (
                "title",
                title,
                sum(word in vectors for word in reference_tokens(title)),
                list(mean_vector),
                [],
            )
        )
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(
        row.similarities
        == pytest.approx(list(map(cosine_to_red, row.synonyms)), abs=1e-5)
        for row in rows
    )


def test_default_model_is_cached_until_input_changes(spark, tmp_path, monkeypatch):
    def get_vocabulary():
        return {row.item for row in reuse_word_vectors(spark, str(tmp_path)).collect()}

    fit_calls, original_fit = [], WordVectors.fit
    monkeypatch.setattr(
        WordVectors, "fit", lambda *args: fit_calls.append(1) or original_fit(*args)
    )
    write_tables(tmp_path, products=[], products_processed=[{"title": "red"}] * 100)
    assert get_vocabulary() == get_vocabulary() == {"red"} and len(fit_calls) == 1
    write_tables(tmp_path, products_processed=[{"title": "blue"}] * 100)
    assert get_vocabulary() == {"red", "blue"}


def search(spark, vectors, search_fn):
    records = [
        {"id": str(i), "vector": list(vector)} for i, vector in enumerate(vectors)
    ]
    result = (
        search_fn(create_local_df(spark, records, "id string, vector array<double>"))
        .toArrow()
        .to_pydict()
    )
    assert sorted(map(int, result["id"])) == list(range(len(vectors)))
    return recall(
        result["id"],
        vectors[list(map(int, result["id"]))],
        result["neighbours"],
        result["similarities"],
    )


def test_exact_search_has_full_recall_across_tiles(spark):
    vectors = np.random.default_rng(4).normal(size=(300, 16))
    assert (
        search(spark, vectors, lambda df: exact_neighbours(df, df, 10, tile_rows=40))
        == 1
    )


def test_cell_pruning_preserves_full_recall_and_skips_most_cells(spark):
    rng = np.random.default_rng(7)
    clustered = (
        rng.normal(size=(20, 16))[rng.integers(20, size=1500)]
        + rng.normal(size=(1500, 16)) * 0.3
    )
    vectors = np.vstack(
        [clustered, rng.normal(size=(100, 16)), np.tile(clustered[0], (50, 1))]
    )
    assert (
        search(spark, vectors, lambda df: all_exact_neighbours(df, 10, cell_rows=40))
        == 1
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    vector_array = pa.array(unit_vectors.tolist())
    kth_similarities = pa.array(np.sort(unit_vectors @ unit_vectors.T)[:, -11])
    assert (
        len(
            find_cells_to_probe(
                vector_array, kth_similarities, fit_cell_centroids(vector_array, 40)
            ).flatten()
        )
        < len(unit_vectors) * 40 / 4
    )


def test_approximate_search_handles_duplicates_and_multilevel_partitioning(spark):
    rng = np.random.default_rng(5)
    clustered = (
        rng.normal(size=(40, 16))[rng.integers(40, size=4000)]
        + rng.normal(size=(4000, 16)) * 0.4
    )
    duplicates = np.tile(clustered[0], (2000, 1))
    near_duplicates = clustered[1] + rng.normal(size=(1000, 16)) * 1e-6
    settings = SearchSettings(cell_rows=100, max_branches=4)
    vectors = np.vstack([clustered, duplicates, near_duplicates, -clustered[:3] * 50])
    assert (
        search(spark, vectors, lambda df: approximate_neighbours(df, 10, settings))
        >= 0.95
    )


def test_approximate_search_maintains_recall_on_unclustered_data(spark):
    vectors = np.random.default_rng(6).normal(size=(6000, 16))
    settings = SearchSettings(cell_rows=500)
    assert (
        search(spark, vectors, lambda df: approximate_neighbours(df, 10, settings))
        >= 0.9
    )
