"""Shared fixtures for the corpus tests."""

import os

import pytest

from tests.llm.corpus import make_edge_case_texts
from tests.support import load


@pytest.fixture(scope="session")
def sample_documents(data_dir):
    return load(data_dir, "documents")


@pytest.fixture(scope="session")
def odd_rows():
    """Return edge-case (doc_id, text) rows, followed by a duplicate row and a row with a null ID."""
    rows = list(enumerate(make_edge_case_texts()))
    return [*rows, rows[-1], (None, "a text that has no id")]


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]
