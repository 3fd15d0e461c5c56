"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.odd_rows import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, write_corpus


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "empty_corpus"])
def plain_corpus(request):
    return request.getfixturevalue(request.param)
