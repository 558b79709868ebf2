"""SparkSession fixtures for the corpus tests."""

import pytest

from tillsight.operators import skew


@pytest.fixture
def big_spark(spread_spark, monkeypatch):
    """Return a session in which no table is small enough to broadcast."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    return spread_spark
