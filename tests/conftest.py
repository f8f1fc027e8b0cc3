"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyhouse.sources.feeds import SCHEMAS
from tallyhouse.storage.warehouse import Warehouse
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import apply_deliveries, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure: Callable[[str, object], None]) -> None:
    """Disable auto-broadcast joins and partition coalescing to get large-table query plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def _sample_data_dir(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale_factor


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory with enough realistic data to test estimates and trained models."""
    return str(_sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory with the smallest sample dataset plus the edge-case rows."""
    source_dir = _sample_data_dir("sf0.001")
    tables = {}
    for name in SCHEMAS:
        sample_rows = pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        tables[name] = [
            *(tuple(row.values()) for row in sample_rows),
            *EDGE_CASE_ROWS[name],
        ]
    return write_tables(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory with only the edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def delivered_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory with the edge-case rows after appending all deliveries to their feeds."""
    return write_tables(
        tmp_path_factory.mktemp("delivered"), apply_deliveries(EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory in which every raw table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)
