"""Shared vocabulary and edge-case document fixtures for the LLM operator tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tillroll.llm.queries import END_ID, RANKS, TOKENIZER
from tillroll.llm.tokenizer import vocabulary_file


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return vocabulary_file(TOKENIZER)


@pytest.fixture(scope="session")
def rank_file() -> str:
    return vocabulary_file(RANKS)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a reference encoder that tokenizes the full text in one call and appends `END_ID`."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
