"""Shared data directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import make_edge_case_corpus, write_documents


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return write_documents(
        tmp_path_factory.mktemp("odd corpus"), make_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("empty corpus"), [])


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
