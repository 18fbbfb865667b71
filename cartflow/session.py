"""SparkSession creation and configuration."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# These only take effect if set before the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# RocksDB keeps streaming state off the heap, so that it can exceed available memory.
_PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Without this, a Python source that replays a batch stops without processing its backlog.
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true",
}

# Parallelism settings whose defaults are sized for a cluster and only add overhead in local mode.
_TASK_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("cartflow")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply default settings to an existing session.

    The time zone is always set to UTC, because naive device timestamps and report dates are UTC.
    All other settings are applied only if unset.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(_PREFERRED_SETTINGS)
    if _get_master_type(spark) == "local":
        cores = str(spark.sparkContext.defaultParallelism)
        defaults |= dict.fromkeys(_TASK_COUNT_SETTINGS, cores)
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_single_node(spark: SparkSession) -> bool:
    """Return whether all tasks run on the driver's machine."""
    return _get_master_type(spark) in ("local", "local-cluster")


def _get_master_type(spark: SparkSession) -> str:
    return spark.sparkContext.master.partition("[")[0]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so that independent jobs run concurrently."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides. Jobs in the original session are not affected."""
    clone = spark.newSession()
    for name, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        # Spark rejects static configs set after startup, which had no effect anyway.
        with suppress(AnalysisException):
            clone.conf.set(name, value)
    for name, value in overrides.items():
        clone.conf.set(name, value)
    return clone


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a DataFrame to ``spark`` so that downstream operations use that session's settings."""
    view_name = f"rows_{uuid.uuid4().hex}"
    # Dropping a view uncaches its plan, so add a dummy column to avoid evicting the caller's cache.
    df.selectExpr("*", f"0 AS {view_name}").createGlobalTempView(view_name)
    bound_df = spark.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    )
    spark.catalog.dropGlobalTempView(view_name)
    return bound_df.drop(view_name)
