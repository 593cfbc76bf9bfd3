"""Shared fixtures: a local SparkSession and the sample tables under ``TEST_DATA_DIR``."""

import os

import duckdb
import pytest

from shelfspark import create_session
from shelfspark.sources.tables import SCHEMAS, get_table_path

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose unintended timestamp conversions.
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = create_session("local[*]", {**options, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def run_sql(data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(get_table_path(data_dir, name)).create_view(name)
        yield lambda sql: conn.sql(sql).to_arrow_table()


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in options.items():
        spark.conf.set(name, value)
    yield
    for name in options:
        spark.conf.unset(name)
