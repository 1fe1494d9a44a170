"""Shared fixtures for Spark sessions and test data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from salesmix.session import build_session
from tests import builders, messy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests are short, so the optimizing JIT compiler would cost more time than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Checksum files, file listing jobs and explain output dominate runtime on small tables.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.ui.explainMode": "simple",
            # Results must not depend on the time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with auto-broadcast disabled, to exercise the large-lookup code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("messy"), messy.tables(seed=7))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("example"), builders.EXAMPLE_TABLES
    )
