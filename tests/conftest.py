"""Shared fixtures for the Spark session, data folders and tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck
from hypothesis import settings as hypothesis_settings
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stowline.session import build_session
from stowline.sources.folders import Folder
from stowline.sources.tables import Table
from stowline.streaming.runner import Run
from tests.odd_data import write_edge_case_dataset
from tests.support import (
    LARGE_DATA_CONF,
    FolderFeedHarness,
    settings,
    split_data_folder,
    write_data_folder,
)

# Every example runs Spark jobs, so use a few examples with many rows each.
hypothesis_settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session that retries failed tasks like a cluster does. Its JVM is tuned for many tiny jobs."""
    session = build_session(
        "stowline-tests",
        "local[4,2]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": (
                "-Xmn512m -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["as_is", "as_if_large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default config, and with the large-input code paths forced."""
    with settings(spark, LARGE_DATA_CONF if request.param == "as_if_large" else {}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder of the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data folder of edge cases."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def many_files_dir(odd_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a copy of the edge-case dataset with each table split into twenty files."""
    return split_data_folder(odd_dir, tmp_path_factory.mktemp("many_files"), files=20)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data folder of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(
    data_root: Path, odd_dir: str, many_files_dir: str, empty_dir: str
) -> dict[str, str]:
    """Return all data folders, keyed by short name."""
    sample_dirs = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}
    generated_dirs = {"odd": odd_dir, "many_files": many_files_dir, "empty": empty_dir}
    return {
        name: str(data_root / folder) for name, folder in sample_dirs.items()
    } | generated_dirs


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> Callable[..., Table]:
    """Return a factory that opens a table by name under the test's `tmp_path`."""

    def open_table(name: str, schema: StructType | str, **options) -> Table:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return Table(spark, str(tmp_path / name), parsed_schema, **options)

    return open_table


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Callable[..., Folder]:
    """Return a factory that opens a plain Parquet folder by name under the test's `tmp_path`."""

    def open_folder(name: str, schema: StructType | str, **partition_by) -> Folder:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return Folder(spark, str(tmp_path / name), parsed_schema, **partition_by)

    return open_folder


@pytest.fixture
def inbox(tmp_path: Path) -> FolderFeedHarness:
    """Return an empty folder-backed feed of topic records."""
    return FolderFeedHarness(tmp_path / "topic")


@pytest.fixture
def run(tmp_path: Path) -> Run:
    """Return a run config that stores checkpoints under the test's `tmp_path`."""
    return Run("job", str(tmp_path / "checkpoints"))
