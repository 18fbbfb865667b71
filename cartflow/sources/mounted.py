"""I/O for large numbers of small files on a file system mounted on all executors.

Spark's file sources collect every file status on the driver, and its writer adds a directory, a
checksum and a commit per output name. Here, tasks list, read and write files directly instead.
"""

import os
import re
import sys
import uuid
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import suppress
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEME = "file:"

# Every listing task scans this many top directory levels to find the entries in its partition.
_COMMON_LEVELS = 2
_MAX_LISTING_TASKS = 16

_PATHS_PER_BATCH = 10_000
_SMALL_FILE_BYTES = 4 << 20
_PLAIN_SUFFIXES = ("", ".csv", ".txt")
_ESCAPED_IN_URIS = re.compile(r'[\s\x00-\x1f"#%<>?\[\\\]^`{|}\x7f-\x9f]')
_FILE_LINES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "path": pa.string(), "lines": pa.list_(pa.binary())}
)


def list_mounted_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path`` of every file under a mounted folder, except those Spark treats as hidden."""
    num_partitions = get_listing_parallelism(spark)

    def list_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id in batch["id"].to_pylist():
                yield from list_partition_files(root, partition_id, num_partitions)

    return spark.range(num_partitions, numPartitions=num_partitions).mapInArrow(
        list_partitions, "path string"
    )


def get_listing_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions used to list a folder."""
    return min(spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)


def list_partition_files(
    root: str, partition_id: int, num_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition of :func:`list_mounted_files` as Arrow record batches."""
    for paths in batched(walk(root, partition_id, num_partitions), _PATHS_PER_BATCH):
        qualified_paths = [
            _SCHEME + os.fsencode(path).decode(errors="replace") for path in paths
        ]
        yield pa.record_batch({"path": qualified_paths})


def walk(
    folder: str, partition_id: int = 0, num_partitions: int = 1, level: int = 1
) -> Iterator[str]:
    """Recursively yield one partition's non-hidden files, ignoring concurrent deletions."""
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            if _is_hidden(entry.name):
                continue
            is_folder = entry.is_dir()
            assign_by_hash = level == _COMMON_LEVELS or (
                level < _COMMON_LEVELS and not is_folder
            )
            if (
                assign_by_hash
                and zlib.crc32(os.fsencode(entry.path)) % num_partitions != partition_id
            ):
                continue
            yield from (
                walk(entry.path, partition_id, num_partitions, level + 1)
                if is_folder
                else [entry.path]
            )


def _is_hidden(name: str) -> bool:
    return (
        name[0] == "."
        or (name[0] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )


def read_small_files(files_df: DataFrame) -> DataFrame:
    """Return the URI, as ``file_name``, and the binary ``lines`` of each readable listed file.

    Files that need Spark's reader for splitting, decompression or checksum verification are
    returned with their ``path`` and null ``lines`` instead.
    """
    repartitioned_df = files_df.select("path").repartition(
        _get_default_parallelism(files_df), "path"
    )
    return repartitioned_df.mapInArrow(
        _read_file_batches, "file_name string, path string, lines array<binary>"
    )


def _read_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        try:
            content = _read_small_file(path.removeprefix(_SCHEME))
        except OSError:
            continue
        if content is None:
            buffer.append({"path": path})
        elif content:
            uri = _ESCAPED_IN_URIS.sub(lambda match: quote(match[0]), path)
            lines = content.removeprefix(BOM_UTF8).removesuffix(b"\n").split(b"\n")
            buffer.append({"file_name": uri, "lines": lines})
        buffered_bytes += len(path) + len(content or b"")
        if buffered_bytes > _SMALL_FILE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _FILE_LINES_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _FILE_LINES_SCHEMA)


def _read_small_file(path: str) -> bytes | None:
    folder, name = os.path.split(path)
    if os.path.splitext(name)[1] not in _PLAIN_SUFFIXES or os.path.exists(
        f"{folder}/.{name}.crc"
    ):
        return None
    size = os.path.getsize(path)
    if not 0 < size <= _SMALL_FILE_BYTES:
        return None if size else b""
    with open(path, "rb") as file:
        return file.read(size)


def write_files(texts: DataFrame, root: str) -> None:
    """Write each ``text``, with a trailing newline, to its ``path`` under a new folder."""
    os.makedirs(root)
    encoded_df = texts.select("path", col("text").cast("binary"))
    repartitioned_df = encoded_df.repartition(
        _get_default_parallelism(texts), "path"
    ).sortWithinPartitions("path")
    repartitioned_df.foreachPartition(partial(_write_partition, root))


def _write_partition(root: str, texts: Iterator[Row]) -> None:
    attempt_id = uuid.uuid4().hex
    for path, rows in groupby(texts, itemgetter(0)):
        folder = os.path.dirname(f"{root}/{path}")
        if not os.path.isdir(folder):
            os.makedirs(folder, exist_ok=True)
        # Write to a temporary file and rename it atomically, so task retries are idempotent.
        temp_path = f"{folder}/.{attempt_id}.draft"
        with open(temp_path, "wb") as file:
            file.writelines(text + b"\n" for _, text in rows)
        os.replace(temp_path, f"{root}/{path}")


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
