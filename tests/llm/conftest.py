from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session")
def sample_rows(small_tables) -> list[tuple[int, str]]:
    table = pq.read_table(os.path.join(small_tables, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def rows(sample_rows) -> list[tuple[int | None, str | None]]:
    """Return the sample documents plus the edge-case rows."""
    return [*sample_rows, *EDGE_CASE_ROWS]


@pytest.fixture(scope="session")
def documents(spark, rows):
    return create_documents_df(spark, rows)


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_documents_df(spark, [])
