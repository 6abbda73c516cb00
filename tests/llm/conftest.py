"""Shared fixtures for the corpus tests."""

import pytest

from blotter.llm import corpus_counts


@pytest.fixture
def small_blocks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reduce the block size so that a small corpus spans many blocks and shards."""
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 20_000)
