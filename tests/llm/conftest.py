import pytest

from eventlens.sources.folders import scratch_tables


@pytest.fixture
def store(spark):
    with scratch_tables(spark, "test") as materialize:
        yield materialize
