import os
from pathlib import Path

import pytest

from eventlens.session import session_builder
from eventlens.streaming.runner import Runner
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    # Deliberately use a fractional-hour UTC offset: results must not depend on the session time zone.
    session = (
        session_builder("eventlens tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["tables", "awkward_tables"])
def any_tables(request) -> str:
    """Parametrize a test over the sample tables and synthetic tables with ties, boundary values and nulls."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def runner(tmp_path) -> Runner:
    return Runner(str(tmp_path / "checkpoint"), drain=True)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
