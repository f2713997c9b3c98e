"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from docketry.llm.queries import BYTE_TOKENIZER
from docketry.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    """Return the path of the byte-level tokenizer file and the reference ``Tokenizer`` loaded from it."""
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    return path, Tokenizer.from_file(path)


@pytest.fixture(scope="session")
def samples(test_data):
    """Return the directory of sample tables used by end-to-end query tests."""
    return str(test_data / "sf0.01")
