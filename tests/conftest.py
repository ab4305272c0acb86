import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from linewise.operators.blocks import BLOCK_SIZE_SETTING
from linewise.session import build_session, settings
from linewise.sinks.tables import AppendTable
from linewise.sources.tables import LINE_SCHEMA
from linewise.streaming.backfill import MIN_SLICES_SETTING
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(local_cores=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_blocks(spark) -> Iterator[None]:
    """Split even short sequences into many blocks and batches, and use a time zone with DST."""
    overrides = {
        BLOCK_SIZE_SETTING: "7",
        MIN_SLICES_SETTING: "3",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        message = "Set TEST_DATA_DIR to the folder that holds sf0.01."
        pytest.exit(message, pytest.ExitCode.USAGE_ERROR)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty_tables")
    write_edge_case_tables(directory, keep=lambda rows: [])
    return str(directory)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """The sample tables with default settings, then the edge-case tables with tiny blocks."""
    if request.param == "odd":
        request.getfixturevalue("tiny_blocks")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def feed(spark, tmp_path) -> AppendTable:
    """A source table of lines that a test appends to while a streaming job reads it."""
    return AppendTable(spark, str(tmp_path / "feed"), LINE_SCHEMA)
