"""Shared fixtures and Hypothesis settings for the corpus operator tests."""

import os

import pytest
from hypothesis import settings

from billflow.llm import queries

settings.register_profile("steady", deadline=None, database=None, derandomize=True)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder with the tokenizers' vocabularies")
    return queries.get_tokenizer_path()
