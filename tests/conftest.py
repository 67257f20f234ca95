import os

import pytest

from nightledger.operators import joins
from nightledger.session import build_session
from nightledger.sources.warehouse import Warehouse
from tests.builders import write_bronze_tables
from tests.odd_market import generate_dirty_tables


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return a data folder with about 500 listings."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    """Return a data folder with about 5,000 listings, enough to measure model accuracy."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data_dir(spark, tmp_path_factory):
    """Create a small data folder of synthetic dirty data."""
    return write_bronze_tables(
        spark, tmp_path_factory.mktemp("odd"), generate_dirty_tables()
    )


@pytest.fixture(params=["large_data_dir", "odd_data_dir"])
def any_data_dir(request):
    """Parametrize a test over the large and the dirty data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def salting(monkeypatch):
    """Lower the thresholds so that join keys are salted as they would be for a large table."""
    monkeypatch.setattr(joins, "ROWS_PER_PART", 10)
    monkeypatch.setattr(joins, "_PARTS_IN_SMALL_TABLE", 0)
