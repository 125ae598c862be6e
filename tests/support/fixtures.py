"""Pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fundlake.operators import balancing, joins
from fundlake.session import build_session
from fundlake.sources.catalog import Namespace
from fundlake.sources.landing import LandingZone
from tests.support.odd_tables import write_edge_case_tables

# Thousands of tiny jobs run faster without the JVM's optimising compiler.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:MetaspaceSize=1g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "fundlake-tests",
        {
            # Allow one retry per task to mimic a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # An unusual UTC offset exposes jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small tables with nulls, duplicates, ties and malformed values, and return their directory."""
    tmp_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tmp_dir)
    return str(tmp_dir)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request) -> str:
    """Return the data directory, parametrized over the standard and edge-case datasets."""
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return f"{request.getfixturevalue('data_root')}/{request.param}"


@pytest.fixture
def namespace(spark) -> Namespace:
    return Namespace.scratch(spark)


@pytest.fixture
def zone(spark) -> LandingZone:
    return LandingZone.scratch(spark)


@pytest.fixture
def nothing_is_small(spark, monkeypatch) -> Iterator[None]:
    """Force large-table query plans: disable data broadcasts, salt joins and rebalance writes."""
    monkeypatch.setattr(joins, "ESTIMATED_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(balancing, "BUSY_CORE_BYTES", 0)
    monkeypatch.setattr(balancing, "SINGLE_TASK_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
