from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from starmart.session import build_session
from starmart.sources.export import Export
from starmart.sources.parquet_store import ParquetStore
from tests.exports import generate_edge_case_tables, write_export


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("starmart-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a generated export of 200 businesses, 1,000 users and 7,000 reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small export in which nearly every value is an edge case."""
    return write_export(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to an export with no rows."""
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_export(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Export]:
    """Factory that builds an export from lists of partial records, keyed by table name."""
    return lambda **tables: Export(
        spark, write_export(tmp_path_factory.mktemp("export"), **tables)
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture
def database_url(spark: SparkSession, tmp_path) -> str:
    """JDBC URL of a new in-memory Derby database in the Spark session's JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path}/database;create=true"
