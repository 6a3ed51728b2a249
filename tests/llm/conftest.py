"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_df,
)
from wattledger.llm.tokenization import (
    MODEL_TOKENIZER,
    MULTILINGUAL_TOKENIZER,
    TokenizerFile,
)


@pytest.fixture(scope="session")
def odd_documents(spark) -> DataFrame:
    """Return edge-case documents with extra columns that collide with internal column names."""
    extra_columns = (lit("extra").alias(name) for name in INTERNAL_COLUMN_NAMES)
    return create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).select(
        "*", *extra_columns
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents) -> DataFrame:
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.read(MODEL_TOKENIZER)


@pytest.fixture(scope="session")
def multilingual() -> TokenizerFile:
    return TokenizerFile.read(MULTILINGUAL_TOKENIZER)
