"""Shared fixtures for the synthetic test corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_folder):
    """Return the documents left-joined with their labels, indexed by `doc_id`."""
    docs, labels = (
        pq.read_table(f"{corpus_folder}/{name}.parquet").to_pandas().set_index("doc_id")
        for name in ("documents", "labels")
    )
    return docs.join(labels).sort_index()
