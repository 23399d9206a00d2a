"""Shared fixtures for the Spark session and test directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartlake import Warehouse, build_session
from tests.datasets import write_empty_tables, write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "cartlake tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # The optimizing JIT compiler is not worth its overhead for many short queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_tables() -> Path:
    """Four months of sample data for a small shop."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def larger_shop_tables() -> Path:
    """Sample data large enough that sketch estimates are no longer exact."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(shop_tables: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_dirty_tables(shop_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(shop_tables: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_empty_tables(shop_tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path: Path) -> Path:
    """An empty source directory for input tables."""
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _get_sample_path(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / name
