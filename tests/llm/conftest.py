"""Fixtures for the corpus tests."""

import pytest

from tendertill.llm.corpus import SCHEMAS
from tests.support import SqlTables


@pytest.fixture(scope="module")
def corpus(tables):
    """Return a DuckDB query helper for the sample corpus."""
    return SqlTables(tables, SCHEMAS)


@pytest.fixture(scope="module")
def sample_texts(corpus):
    """Map each document ID in the sample corpus to its text."""
    return dict(corpus.fetch("SELECT doc_id, text FROM documents"))
