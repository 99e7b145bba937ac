import os

import pytest

from tests.llm.samples import edge_case_documents
from threadlens.runtime import create_small_dataframe


@pytest.fixture(scope="session")
def tokenizer_files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")


@pytest.fixture
def corpus(spark):
    """Return a factory that builds documents from an id-to-text dict or a list (ids from 0)."""

    def build(texts):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return create_small_dataframe(
            spark, rows, "doc_id BIGINT, text STRING"
        ).coalesce(3)

    return build


@pytest.fixture(scope="session")
def odd_docs(spark):
    return edge_case_documents(spark)
