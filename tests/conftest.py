"""Shared pytest fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from fieldtrail.runtime import scratch
from fieldtrail.runtime.settings import BROADCAST_GRAPH_BYTES
from fieldtrail.session import build_session
from tests.comparison import DuckDBTables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-set", default="sf0.01", help="the folder in TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and a DST transition in March expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("fieldtrail-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data sets.", pytrace=False
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--data-set")
    )


@pytest.fixture(scope="session")
def tables(data_dir: str) -> DuckDBTables:
    return DuckDBTables(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it on teardown."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scratch_tables(monkeypatch: pytest.MonkeyPatch) -> list[list[dict]]:
    """Capture the rows of every scratch table written during a test."""
    captured_tables, original_save = [], scratch._save

    def save_and_capture(*args: object) -> DataFrame:
        saved_df = original_save(*args)
        captured_tables.append(
            [row.asDict(recursive=True) for row in saved_df.collect()]
        )
        return saved_df

    monkeypatch.setattr(scratch, "_save", save_and_capture)
    return captured_tables


@pytest.fixture(params=["broadcast edges", "shuffled edges"])
def any_graph_size(request: pytest.FixtureRequest, configure: Callable) -> None:
    """Run a test with both broadcast (small graph) and shuffle (large graph) traversal."""
    if request.param == "shuffled edges":
        configure(BROADCAST_GRAPH_BYTES.key, -1)
