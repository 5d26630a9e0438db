"""Spark session and directory fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from hypothesis import settings

from feedgauge.registry import discover_jobs
from feedgauge.session import build_session
from tests.logs import LogDirectory

# Each Hypothesis example can run several Spark jobs, so use a small, deterministic set.
settings.register_profile(
    "spark", max_examples=15, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "feedgauge-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.maxMetadataStringLength": "2000",
            # On a local disk, the defaults spawn several processes for every checkpoint file.
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample tables, with about 100,000 feed actions."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def logs(tmp_path) -> LogDirectory:
    """A data directory with empty tables for a test to populate."""
    return LogDirectory(tmp_path / "data")


@pytest.fixture
def result_of(spark, logs):
    """A function that runs a job by name on the rows that the test has added to `logs`."""
    return lambda job_name: discover_jobs()[job_name](spark, logs.path)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
