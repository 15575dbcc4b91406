import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lakesmelt.session import build_session
from lakesmelt.tables.catalog import create_temp_namespace
from tests.awkward_data import build_edge_case_tables, write_data_folder
from tests.sessions import with_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # DST starts in this zone during the forecast week, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Europe/Zurich",
    }
    session = build_session("lakesmelt-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so that small inputs are planned like large ones."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(spark, settings):
        yield


@pytest.fixture
def namespace(spark: SparkSession) -> str:
    return create_temp_namespace(spark, "test")


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), build_edge_case_tables(), like=small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    tables = {name: [] for name in build_edge_case_tables()}
    return write_data_folder(tmp_path_factory.mktemp("empty"), tables, like=small_dir)


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
