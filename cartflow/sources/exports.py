"""Read folders of scored CSV exports, tolerating unreadable and malformed files.

Exports written by this library use the CSV reader, which supports multiline cells. Other files are
read once as lines, so a file of any size can be split across tasks. A first pass over those lines
validates each file; a second parses the records of the valid files into rows.
"""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    contains,
    desc,
    get,
    lit,
    min_by,
    unix_seconds,
    when,
)
from pyspark.sql.types import DoubleType, StructField, TimestampType

from cartflow import folders
from cartflow.functions.csv_cells import cell_count, cells, has_open_quote, header_index
from cartflow.functions.fields import (
    empty_as_null,
    finite_or_null,
    parse_timestamp,
    all_non_empty,
)
from cartflow.operators.events import with_column_computed_once
from cartflow.operators.groups import create_small_dataframe
from cartflow.operators.joins import lookup_join
from cartflow.schemas import SCORED_EXPORT
from cartflow.session import run_concurrently
from cartflow.sources import mounted
from cartflow.sources.lines import (
    SKIP_UNREADABLE,
    iter_path_batches,
    materialize_listed_lines,
    materialize_lines,
)
from cartflow.sources.outputs import read_schema_file, read_csv

SNAPSHOT_FILES = 100

# Disable column pruning; otherwise rows are only validated on the columns that a query uses.
_SKIP_MALFORMED_OPTIONS = SKIP_UNREADABLE | {
    "mode": "DROPMALFORMED",
    "enforceSchema": "false",
    "columnPruning": "false",
}


def read_exports(
    spark: SparkSession, folder: str, newest: int | None = None
) -> DataFrame:
    """Read scored carts, with their ``file_name``, from all or the ``newest`` files in a folder.

    Unreadable files, malformed files and a missing folder produce no rows. If the folder is a
    streaming sink, only committed files are read.
    """
    if not folders.exists(spark, folder):
        paths = []
    elif newest is not None:
        paths = [
            folders.escape_glob(path) for path in newest_paths(spark, folder, newest)
        ]
    elif root := _resolve_external_mount(spark, folder):
        return parse_exports(
            materialize_listed_lines(mounted.list_mounted_files(spark, root))
        )
    else:
        paths = [folder]
    return read_export_files(spark, folder, paths)


def _resolve_external_mount(spark: SparkSession, folder: str) -> str | None:
    """Return the executor mount path, if any, of a folder with no schema file or commit log."""
    if folders.is_file(spark, folder) or folders.is_streaming_output(spark, folder):
        return None
    return (
        folders.mounted_path(spark, folder)
        if read_schema_file(spark, folder) is None
        else None
    )


def read_export_files(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    """Read the given files of an export folder. See :func:`read_exports`."""
    schema = read_schema_file(spark, folder)
    if schema is None or not paths:
        return parse_exports(materialize_lines(spark, paths))
    null_cols = {field.name: lit(None).cast(field.dataType) for field in SCORED_EXPORT}
    missing_cols = {
        name: col for name, col in null_cols.items() if name not in schema.names
    }
    df = read_csv(spark, paths, schema, **_SKIP_MALFORMED_OPTIONS).withColumns(
        missing_cols
    )
    exports_df = df.select(
        F.col("_metadata.file_path").alias("file_name"), *SCORED_EXPORT.names
    )
    return exports_df.withColumn("total_cart_value", finite_or_null("total_cart_value"))


def read_listed_exports(
    spark: SparkSession, folder: str, files_df: DataFrame
) -> DataFrame:
    """Read any number of export files listed in a ``path`` column. See :func:`read_export_files`."""
    if _resolve_external_mount(spark, folder):
        return parse_exports(materialize_listed_lines(files_df))
    dfs = [
        read_export_files(spark, folder, paths)
        for paths in iter_path_batches(files_df, files_df.count())
    ]
    return union_exports(*dfs) if dfs else read_export_files(spark, folder, [])


def union_exports(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union exports by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), others, first
    )


def newest_files(listing_df: DataFrame, count: int = SNAPSHOT_FILES) -> DataFrame:
    """Return ``file_name`` and ``modified_at`` of the newest files; ties sort by ascending name."""
    files_df = listing_df.select("file_name", "modified_at")
    return files_df.orderBy(desc("modified_at"), "file_name").limit(count)


def list_files(
    spark: SparkSession, folder: str, since: datetime | None = None
) -> DataFrame:
    """List each file's URI, as ``file_name``, and its ``modified_at``, without opening it.

    Spark returns no row for zero-byte files, so only those are looked up individually.
    """
    files_df = _scan_file_metadata(spark, folder, since)
    uris = files_df.inputFiles()
    if files_df.count() == len(uris):
        return files_df
    normalized_uris = [(uri.replace(":///", ":/", 1),) for uri in uris]
    uris_df = create_small_dataframe(spark, normalized_uris, "file_name string")
    empty_files = [
        uri for (uri,) in uris_df.join(files_df, "file_name", "anti").collect()
    ]
    mtimes = run_concurrently(
        spark, partial(folders.modified_at, spark), map(folders.from_uri, empty_files)
    )
    return files_df.union(
        create_small_dataframe(spark, list(zip(empty_files, mtimes)), files_df.schema)
    )


def newest_paths(spark: SparkSession, folder: str, count: int) -> list[str]:
    """Return the paths of a folder's :func:`newest_files`, including empty files."""
    candidates_df = newest_files(_scan_file_metadata(spark, folder), count)
    num_found, min_mtime = candidates_df.agg(
        F.count("*"), unix_seconds(F.min("modified_at"))
    ).first()
    since = (
        datetime.fromtimestamp(min_mtime - 1, UTC)
        if num_found and num_found == count
        else None
    )
    newest_df = newest_files(list_files(spark, folder, since), count)
    return [folders.from_uri(file.file_name) for file in newest_df.collect()]


def _scan_file_metadata(
    spark: SparkSession, folder: str, since: datetime | None = None
) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if since:
        reader = reader.options(
            modifiedAfter=f"{since:%Y-%m-%dT%H:%M:%S}", timeZone="UTC"
        )
    metadata_df = reader.load(folder).select("_metadata.file_path", "modificationTime")
    return metadata_df.toDF("file_name", "modified_at")


def file_health(lines_df: DataFrame) -> DataFrame:
    """Return the ``records`` count, ``status`` and column ``positions`` of each file with a header.

    The status is ``header_only``, ``malformed`` (a record has too many cells or an unclosed quote,
    indicating a corrupt write) or ``ok``. Only numeric values are aggregated, which avoids a sort.
    """
    has_column_name = F.col("line_text").rlike("|".join(SCORED_EXPORT.names))
    parsed_header = when(
        has_column_name | contains("line_text", lit('"')), cells("line_text")
    )
    positions = [header_index(name, F.col("as_header")) for name in SCORED_EXPORT.names]
    file_stats_df = (
        with_column_computed_once(
            lines_df.where(all_non_empty("line_text")), "as_header", parsed_header
        )
        .withColumn("cells", cell_count("line_text"))
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_no"),
            min_by("cells", "line_no").alias("header_cells"),
            array(*[min_by(position, "line_no") for position in positions]).alias(
                "positions"
            ),
            (F.count("*") - 1).alias("records"),
            F.max("cells").alias("most_cells"),
            F.max(when(has_open_quote("line_text"), F.col("line_no"))).alias(
                "last_open_quote"
            ),
        )
    )
    has_extra_cells = F.col("most_cells") > F.col("header_cells")
    status = (
        when(F.col("records") == 0, "header_only")
        .when(
            has_extra_cells | (F.col("last_open_quote") > F.col("header_no")),
            "malformed",
        )
        .otherwise("ok")
    )
    return file_stats_df.select(
        "file_name", "header_no", "positions", "records", status.alias("status")
    )


def parse_exports(lines_df: DataFrame) -> DataFrame:
    """Parse the records of all valid files into a typed DataFrame, matching columns by header name.

    Cells that are missing, empty or cannot be cast become null. Duplicate rows are kept.
    """
    valid_files_df = file_health(lines_df).where(F.col("status") == "ok")
    headers_df = valid_files_df.select("file_name", "header_no", "positions")
    joined_df = lookup_join(
        lines_df.where(all_non_empty("line_text")), headers_df, ["file_name"], "inner"
    )
    records_df = joined_df.where(F.col("line_no") > F.col("header_no"))
    typed_cols = [
        _cast_cell(get("cells", F.col("positions")[index]), field).alias(field.name)
        for index, field in enumerate(SCORED_EXPORT)
    ]
    return with_column_computed_once(records_df, "cells", cells("line_text")).select(
        "file_name", *typed_cols
    )


def _cast_cell(cell: Column, field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return parse_timestamp(cell)
    value = empty_as_null(cell).try_cast(field.dataType)
    return finite_or_null(value) if isinstance(field.dataType, DoubleType) else value
