"""File and directory utilities for any Hadoop file system accessible to the cluster.

These handle only paths and small metadata files. Table data is always read and written by Spark.
"""

import re
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Directory in which a streaming file sink records its committed files.
COMMIT_LOG = "_spark_metadata"

_GLOB_CHARACTERS = re.compile(r"([\\{}\[\]*?])")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches at least one file or directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_streaming_output(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory is a streaming sink, where only committed files are valid."""
    return exists(spark, f"{folder}/{COMMIT_LOG}")


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the URI scheme is not ``file``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return a file's modification time in UTC."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return datetime.fromtimestamp(
        fs.getFileStatus(hadoop_path).getModificationTime() / 1000, UTC
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text_atomic(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.draft"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by :func:`write_text_atomic`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\1", path)


def from_uri(uri: str) -> str:
    """Decode and normalize a file URI reported by Spark."""
    return unquote(uri).replace(":///", ":/", 1)
