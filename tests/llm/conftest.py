"""Shared fixtures for small corpora and tokenizer files."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from wardstar.llm.queries import END_ID, WORD_TOKENIZER
from wardstar.llm.token_ids import tokenizer_file


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return tokenizer_file(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(word_tokenizer):
    """Return a reference encoder that runs `tokenizers` on the full text and appends `END_ID`."""
    tokenizer = Tokenizer.from_file(word_tokenizer)
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    )
