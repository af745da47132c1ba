import pytest

from forecourt.llm import hamming, shards
from forecourt.operators import joins
from tests.llm import corpora


@pytest.fixture(scope="session")
def tidy(spark):
    return corpora.create_test_df(spark, corpora.make_clean_rows())


@pytest.fixture(scope="session")
def untidy(spark):
    return corpora.with_clashing_columns(
        corpora.create_test_df(spark, corpora.make_dirty_rows())
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpora.create_test_df(spark, [])


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds to disable broadcast joins and force bucket splitting and multi-stage shuffles."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "KEY_SLOTS", 64)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(hamming, "BUCKET_SIZE", 16)
    monkeypatch.setattr(shards, "FAN_OUT", 4)
    monkeypatch.setattr(shards, "MAX_PARTITIONS", 4)
