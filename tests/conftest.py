import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.builders import write_tables
from tests.fleet import write_fleet
from wakeline.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("wakeline-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        # Disable the optimizing JIT compiler, which does not pay off for thousands of short jobs.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleet_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write all input tables for a small fleet with dirty data and return their directory."""
    data_dir = tmp_path_factory.mktemp("fleet")
    write_fleet(data_dir)
    return str(data_dir)


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that runs a predefined query on the given reports and other tables."""
    return lambda query, reports, **tables: query(
        spark, write_tables(tmp_path, position_reports=reports, **tables)
    )


@pytest.fixture
def scattered_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as they would on a cluster."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
