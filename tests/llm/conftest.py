"""Fixtures for the corpus operators."""

import os

import pytest

from platemap.llm import corpus


@pytest.fixture
def small_blocks(monkeypatch):
    """Partition a small corpus into many blocks and buckets."""
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 1 << 11)
    monkeypatch.setattr(corpus, "_MAX_TASKS", 5)


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
