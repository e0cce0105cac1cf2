import os
from pathlib import Path

import pytest

from tests.odd_tables import write_empty_copy, write_edge_case_copy
from tests.support import TableFactory
from tillhouse import Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of queries too short to benefit from the JVM's optimising JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # The recovery tests inject data loss far more often than it occurs on a real cluster.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST gaps, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(test_data, tmp_path_factory) -> dict[str, str]:
    """Return the dataset directories: unmodified, with edge-case values injected, and empty."""
    smallest_dataset_dir = test_data / "sf0.001"
    return {
        "given": str(test_data / "sf0.01"),
        "odd": write_edge_case_copy(
            smallest_dataset_dir, tmp_path_factory.mktemp("odd")
        ),
        "empty": write_empty_copy(
            smallest_dataset_dir, tmp_path_factory.mktemp("empty")
        ),
    }


@pytest.fixture(scope="session")
def rows(spark) -> TableFactory:
    return TableFactory(spark)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.create(spark, str(tmp_path / "warehouse"))
