"""Write job results: exports as CSV, tables as Parquet.

A job writes each result to its own subfolder of the output folder. A rerun overwrites that result
and leaves the rest of the folder unchanged.
"""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartflow import folders

# Sidecar file that stores the schema and marks a CSV folder as written by this library.
_SCHEMA_FILE_NAME = "_cartflow_layout.json"

# Standard CSV: a header row, quotes escaped by doubling, and no whitespace trimming.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITER_OPTIONS = _CSV_DIALECT | {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
}


def replace_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the CSV export ``name`` with ``rows`` and read it back."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").options(**CSV_WRITER_OPTIONS).csv(path)
    write_schema_file(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)


def write_schema_file(rows: DataFrame, folder: str) -> None:
    """Write the schema file that readers of a CSV folder rely on, unless it already exists."""
    if read_schema_file(rows.sparkSession, folder) is None:
        folders.write_text_atomic(
            rows.sparkSession, f"{folder}/{_SCHEMA_FILE_NAME}", rows.schema.json()
        )


def read_schema_file(spark: SparkSession, folder: str) -> StructType | None:
    """Return the schema of a CSV folder written by this library, or None for any other folder."""
    schema_path = f"{folder}/{_SCHEMA_FILE_NAME}"
    if not folders.exists(spark, schema_path):
        return None
    return StructType.fromJson(json.loads(folders.read_text_file(spark, schema_path)))


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType, **options: str
) -> DataFrame:
    """Losslessly read a CSV export written by this library.

    For streaming exports, only committed files are read. Use ``exports.read_exports`` for external
    or corrupt folders.
    """
    # Blank cells are null for any nullValue; a value that never occurs keeps "" an empty string.
    reader = spark.read.options(
        **_CSV_DIALECT, nullValue=uuid.uuid4().hex, multiLine=True
    )
    return reader.options(**options).schema(schema).csv(path)


def replace_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``name`` with ``rows`` and read it back."""
    path = f"{folder}/{name}"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def append_batch(
    rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a micro-batch to a table. A replayed batch overwrites its earlier attempt."""
    replace_partitions(
        rows.withColumn("batch", lit(batch_id)), path, [*partition_by, "batch"]
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the ``schema`` columns of a table. The result is empty if nothing has been written."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    paths = [path] if folders.exists(spark, path) else []
    return spark.read.schema(schema).parquet(*paths).select(*schema.names)
