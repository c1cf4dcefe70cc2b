import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def corpus_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def many_partitions(many_partitions, monkeypatch):
    """Extend the base fixture to treat every lookup table as too large to broadcast."""
    monkeypatch.setattr("shelfwright.llm.rows.BROADCAST_BYTES", -1)
