"""Fixtures for the text operator tests."""

import pytest

from lensgraft.llm import (
    metric_join,
    neighbourhoods,
    parcels,
    suffix_array,
    vector_blocks,
)


@pytest.fixture
def in_small_parts(monkeypatch):
    """Reduce block, range and region sizes so that small inputs are split into many of each."""
    monkeypatch.setattr(parcels, "RECORDS_PER_ADDRESS", 300)
    monkeypatch.setattr(suffix_array, "BLOCK_BYTES", 700)
    monkeypatch.setattr(neighbourhoods, "COMMON", 3)
    monkeypatch.setattr(metric_join, "TASK_LOAD", 12 * metric_join.DOCUMENT_OVERHEAD)
    monkeypatch.setattr(vector_blocks, "BLOCK_VALUES", 200)


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return the sample document texts keyed by ``doc_id``."""
    return {row["doc_id"]: row["text"] for row in sample.rows("documents")}
