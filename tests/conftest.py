"""Shared fixtures: a local Spark session and the test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from peerlift.queries.dataset import Dataset
from peerlift.session import build_session, changed_settings
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import NO_BROADCASTS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a time zone with daylight saving time to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone=America/New_York -Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the test tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(spark: SparkSession, data_root: str) -> Dataset:
    """Return a realistic dataset with about a thousand active customers."""
    return Dataset(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return Dataset(
        spark, write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with broadcast joins, then with the shuffle joins used for inputs too large to broadcast."""
    with changed_settings(spark, NO_BROADCASTS if request.param == "shuffled" else {}):
        yield
