"""Read text files as rows of ``file_name``, ``line_no`` and ``line_text``.

``line_no`` increases within a file but may have gaps. This lets many tasks read one large file
without knowing the line counts of the other splits.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    split,
    when,
)

from cartflow import folders
from cartflow.schemas import LINE
from cartflow.scratch import materialize_with_metric, stored
from cartflow.session import bind_to_session, clone_session
from cartflow.sources import mounted

# By default a file stream ignores a file that is a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"

SKIP_UNREADABLE = {"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"}

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Line numbers reserved per byte of split offset, and row IDs available to each task.
_LINE_NUMBERS_PER_BYTE = 1 << 16
_ROW_IDS_PER_TASK = 1 << 33

# Setting the file open cost to the split size limits each task to a single split.
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILES_PER_BATCH = 10_000


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _scan(spark: SparkSession, paths: list[str], **options: str) -> DataFrame:
    text_df = spark.read.options(**_TEXT_OPTIONS, **options).text(paths)
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        _strip_carriage_return(col("value")).alias("line_text"),
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to lines that come directly from a scan. No-op if the column exists."""
    if "line_no" in lines_df.columns:
        return lines_df
    task_row_id = monotonically_increasing_id() % _ROW_IDS_PER_TASK
    line_no = col("split_start") * _LINE_NUMBERS_PER_BYTE + task_row_id
    return lines_df.select("file_name", line_no.alias("line_no"), "line_text")


def scan_splits(
    spark: SparkSession, paths: list[str], split_bytes: int | None = None
) -> DataFrame:
    """Scan large files into lines for :func:`with_line_numbers`; ``file_name`` is the file URI.

    Each task reads one split of one file, so line numbers are independent of other files.
    """
    split_size = str(split_bytes or spark.conf.get(_SPLIT_SETTINGS[0]))
    scan_session = clone_session(spark, dict.fromkeys(_SPLIT_SETTINGS, split_size))
    return bind_to_session(spark, _scan(scan_session, paths))


def get_first_lines(splits_df: DataFrame) -> DataFrame:
    """Return the first line of each file from :func:`scan_splits`, reading one line per task."""
    # The DataFrame API only creates a LocalLimit under a GlobalLimit, so strip the GlobalLimit.
    spark = splits_df.sparkSession
    local_limit_plan = splits_df.limit(1)._jdf.logicalPlan().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    first_lines_df = DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )
    return with_line_numbers(first_lines_df).where(col("line_no") == 0)


def materialize_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read and materialize lines once, as files may change or disappear. Skip unreadable files."""
    if not paths:
        return spark.createDataFrame([], LINE).limit(0)
    return stored(with_line_numbers(_scan(spark, paths, **SKIP_UNREADABLE)))


def materialize_listed_lines(files_df: DataFrame) -> DataFrame:
    """Like :func:`materialize_lines`, for any number of mounted files listed in a ``path`` column."""
    exploded_lines = posexplode_outer("lines").alias("line_no", "line")
    exploded_df = mounted.read_small_files(files_df).select(
        "file_name", "path", exploded_lines
    )
    materialized_df, unread_count = materialize_with_metric(exploded_df, count("path"))
    lines_df = materialized_df.where(col("path").isNull()).select(
        "file_name",
        col("line_no").cast("long"),
        _strip_carriage_return(col("line").cast("string")).alias("line_text"),
    )
    path_batches = iter_path_batches(
        materialized_df.where(col("path").isNotNull()), unread_count
    )
    fallback_dfs = [
        materialize_lines(files_df.sparkSession, paths) for paths in path_batches
    ]
    return reduce(DataFrame.unionByName, fallback_dfs, lines_df)


def iter_path_batches(files_df: DataFrame, num_files: int) -> Iterator[list[str]]:
    """Yield the glob-escaped ``path`` values of ``num_files`` files in bounded batches."""
    if num_files:
        paths_df = files_df.select("path").repartition(
            1 + num_files // _FILES_PER_BATCH
        )
        for batch in batched(paths_df.toLocalIterator(), _FILES_PER_BATCH):
            yield [folders.escape_glob(path) for (path,) in batch]


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode whole files, given as ``file_name`` and ``file_text``, into one row per line."""
    exploded_lines = posexplode(split("file_text", "\n")).alias("line_no", "line_text")
    lines_df = files_df.select("file_name", exploded_lines)
    return lines_df.withColumn("line_text", _strip_carriage_return(col("line_text")))


def stream_file_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each file that arrives in a folder, without opening the file."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    reader = reader.options(
        maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=_FILES_PER_BATCH
    )
    return reader.load(folder, recursiveFileLookup=True).select("path")


def collect_paths(batch_df: DataFrame) -> list[str]:
    """Collect the glob-escaped paths in a bounded micro-batch of :func:`stream_file_paths`."""
    return [folders.escape_glob(path) for (path,) in batch_df.collect()]
