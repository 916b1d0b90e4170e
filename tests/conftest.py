import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import write_data_folder
from tillhouse.session import get_spark_session
from tillhouse.sources.database import configured_or_embedded_database
from tillhouse.sources.folders import DataFolder, FolderStore


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a non-UTC time zone to expose time zone dependencies.

    Failed tasks are retried, as on a cluster. The JVM is tuned for many short queries.
    """
    session = get_spark_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> FolderStore:
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture
def awkward_store(spark, awkward_data, tmp_path) -> FolderStore:
    return FolderStore(
        spark, str(tmp_path / "copy"), base=DataFolder(spark, awkward_data)
    )


@pytest.fixture
def database(spark):
    with configured_or_embedded_database(spark) as db:
        yield db
