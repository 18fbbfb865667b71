"""Materialize intermediate results to shared storage so that they survive executor loss."""

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable
from functools import lru_cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartflow import folders
from cartflow.session import (
    CHECKPOINT_DIR_SETTING,
    bind_to_session,
    is_single_node,
    clone_session,
)

# Without file cleanup, shuffle files stay on disk until their query plan is garbage-collected.
_LOW_DISK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if unset.

    Only single-node sessions may omit it. They get a temporary directory that is removed on exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not is_single_node(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _create_temp_dir()
    if not is_single_node(spark):
        _require_shared_storage(spark, checkpoint_dir)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@lru_cache(maxsize=8)
def _require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is a local file system path that is not mounted on the executors."""
    mount_path = folders.mounted_path(spark, folder)
    if mount_path is None:
        return
    sc = spark.sparkContext
    probe_dir = f"{mount_path}/cartflow-{sc.applicationId}"
    os.makedirs(probe_dir, exist_ok=True)
    probes = sc.parallelize([probe_dir] * sc.defaultParallelism)
    if not all(probes.map(os.path.isdir).collect()):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_SETTING} is {folder}, which not all executors can see"
        )


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="cartflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/cartflow-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning. Use for small aggregates."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, read_by: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet. Use for large results that are read selectively."""
    spark = read_by or rows.sparkSession
    path = new_workspace_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame,
    metric: Column,
    materialize: Callable[[DataFrame], DataFrame] = stored,
) -> tuple[DataFrame, Any]:
    """Return the materialized DataFrame and an aggregate metric observed in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


class RollingCheckpoint:
    """A checkpoint for iterative jobs that keeps only the latest version on disk."""

    def __init__(self) -> None:
        self._path: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write a new version, then delete the previous one, which ``rows`` may depend on."""
        spark = rows.sparkSession
        path = new_workspace_path(rows.sparkSession, "rows")
        rows.write.parquet(path)
        if self._path:
            fs, previous_path = folders.resolve_hadoop_path(spark, self._path)
            fs.delete(previous_path, True)
        self._path = path
        return spark.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Temporary storage for a job that materializes each large step before starting the next.

    Steps run in a separate session that cleans up shuffle files as soon as each step is saved.
    Exiting the ``with`` block deletes the saved steps; only results from :meth:`keep` stay valid.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._caller = spark
        self._folder = new_workspace_path(spark, "steps")
        self._spark = clone_session(spark, _LOW_DISK_SETTINGS)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        fs, scratch_path = folders.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(scratch_path, True)

    def take(self, rows: DataFrame) -> DataFrame:
        """Bind an input DataFrame to the scratch session without computing it."""
        return bind_to_session(self._spark, rows)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result for later steps to read."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the final result and return it in the caller's session."""
        return stored(rows, self._caller)
