"""Readers for a corpus directory containing the ``documents`` and ``labels`` Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cartflow.session import configure


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return configure(spark).read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 labels for a subset of documents: ``doc_id``, ``quality`` and ``toxic``."""
    return configure(spark).read.parquet(f"{data_dir}/labels.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` is in a fold, using CRC32 for portability. Null IDs never match."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
