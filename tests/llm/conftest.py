"""Fixtures for dataset directories containing a documents table."""

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("awkward"), make_edge_case_documents())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_documents"), [])


@pytest.fixture(params=["small_town", "awkward_corpus", "empty_corpus"])
def any_corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the typical, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
