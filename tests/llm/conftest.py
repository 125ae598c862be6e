"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the path to a 1,000-document corpus with labels, pages and embeddings."""
    return f"{data_root}/sf0.01"


@pytest.fixture
def many_tasks(spark, nothing_is_small, monkeypatch):
    """Disable broadcasts and shuffle partition coalescing to get the query plans of a large corpus."""
    monkeypatch.setattr("fundlake.llm.corpus.MAX_BROADCAST_IDS", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
