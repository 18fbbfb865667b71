"""Shared SparkSession and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from cartflow import build_session
from cartflow.operators.joins import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from cartflow.session import CHECKPOINT_DIR_SETTING, clone_session
from tests import odd_shop
from tests.shop import StreamHarness, write_input_tables

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny tasks; these two settings reduce task startup time.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            # The local filesystem has cheap file opens, atomic renames and its own checksums.
            "spark.sql.files.openCostInBytes": str(256 << 10),
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Return a session that forces large-data code paths: no broadcast joins, salted keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES_CONF: "-1",
        HOT_KEY_ROWS_CONF: "20",
    }
    return clone_session(spark, overrides)


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path of a dataset large enough to evaluate model accuracy."""
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **odd_shop.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("empty"), rule_sets=odd_shop.rule_sets()
    )


@pytest.fixture
def rig(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)
