"""Shared Spark session and test data fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from riskweir.operators import graph, skew
from riskweir.session import configure
from tests import samples

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a non-UTC time zone to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Write every table with edge-case data."""
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Write tables that are empty except for one saved model."""
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"), forest_nodes=samples.forest("v1")
    )


@pytest.fixture(scope="session")
def saved_forests(odd_tables) -> str:
    return f"{odd_tables}/forest_nodes.parquet"


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr(skew, "SAMPLE_RATE", 0.5)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(graph, "CHUNK_ROWS", 40)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
