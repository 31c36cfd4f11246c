"""Fixtures that provide directories of corpus tables."""

import os

import pytest

from tests.llm.corpus import edge_case_tables, write_tables


@pytest.fixture(scope="session")
def sample_corpus(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_corpus(samples):
    """Return the path of a corpus large enough to train the classifiers."""
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd_corpus"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_corpus", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
