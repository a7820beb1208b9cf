"""Shared corpus fixtures for the text operator tests."""

from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def documents(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from texts, numbered from 0 unless ids are given."""

    def create_documents(
        texts: Sequence[str | None], ids: Sequence[int | None] | None = None
    ) -> DataFrame:
        rows = list(zip(range(len(texts)) if ids is None else ids, texts))
        return spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 2), "doc_id long, text string"
        )

    return create_documents


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    """The texts of the 1,000 sample documents, keyed by ``doc_id``."""
    table = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}
