"""Read a streaming query's state store from its checkpoint."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartflow import folders
from cartflow.session import bind_to_session, clone_session


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the ``key`` and ``value`` of each state row as of the last committed batch.

    Spark's reader double-escapes its path, so it cannot find a folder whose name contains a space
    or a percent sign. As a workaround, the checkpoint is read through a Hadoop ViewFs mount point
    whose name needs no escaping.
    """
    fs, hadoop_path = folders.resolve_hadoop_path(spark, checkpoint)
    checkpoint_uri = fs.makeQualified(hadoop_path).toUri().toString()
    mount_table = f"state-{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_uri).hex}"
    viewfs_session = clone_session(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./checkpoint": checkpoint_uri}
    )
    return bind_to_session(
        spark,
        viewfs_session.read.format("statestore").load(
            f"viewfs://{mount_table}/checkpoint"
        ),
    )
