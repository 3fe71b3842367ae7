"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tierhouse import Lakehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task to mimic task retries on a cluster.
    session = build_session("tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    edge_case_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(edge_case_dir)
    return edge_case_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, configure) -> str:
    """Use the sample tables, then the edge-case tables with no broadcasts and a non-UTC time zone."""
    if request.param == "odd":
        request.getfixturevalue("no_broadcast")
        configure("spark.sql.session.timeZone", "America/St_Johns")
    return request.getfixturevalue(f"{request.param}_dir")
