import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.builders import make_lake
from tests.hostile import write_empty_snapshot, write_adversarial_snapshot
from towerlake import Lake
from towerlake.session import start_session

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session with a large UTC offset to expose any dependence on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def snapshot(data_folder) -> str:
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def larger_snapshot(data_folder) -> str:
    """Return a snapshot with enough towers to evaluate estimates and models."""
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def hostile_snapshot(tmp_path_factory) -> str:
    return write_adversarial_snapshot(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(params=["larger_snapshot", "hostile_snapshot"])
def either_snapshot(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory) -> str:
    return write_empty_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return make_lake(spark, tmp_path)
