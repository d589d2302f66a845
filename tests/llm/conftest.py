"""Fixtures for the corpus tests."""

import os

import pytest
from pyspark.sql import functions as F

from tests.llm.support import CONFLICTING_COLUMNS, DOCS_SCHEMA


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def documents(spark):
    """Return a document DataFrame factory that adds columns colliding with the operators' own."""

    def create_documents(rows):
        docs = spark.createDataFrame(rows, DOCS_SCHEMA)
        return docs.withColumns(
            {name: F.lit(f"extra {name}") for name in CONFLICTING_COLUMNS}
        )

    return create_documents
