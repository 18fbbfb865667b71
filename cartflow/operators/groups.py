"""Helpers for small static DataFrames and reports that must include a fixed set of groups."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_every_group(
    df: DataFrame, group_col: str, groups: Sequence[str | int]
) -> DataFrame:
    """Add one placeholder row per group, with nulls in all other columns.

    Grouping by ``group_col`` then returns every group. Aggregates that ignore nulls are unaffected.
    """
    labels = explode(lit(list(groups))).alias(group_col)
    placeholders = df.sparkSession.range(1, numPartitions=1).select(labels)
    return df.unionByName(placeholders, allowMissingColumns=True)
