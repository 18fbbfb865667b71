"""Build packed training sequences from raw documents: clean, deduplicate, mix and pack.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous one. Results are materialized as Parquet in the
cluster's shared directory, so losing an executor recomputes at most part of one stage.

Every stage handles nulls in any column, texts of any length, duplicate rows and empty tables, as
documented by its operator; null text is treated as empty. All stages but the last preserve their
input columns, regardless of column names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from cartflow.llm.corpus import read_documents
from cartflow.llm.line_dedup import drop_common_lines
from cartflow.llm.mixing import round_robin_weights, mix_sources
from cartflow.llm.near_dedup import drop_near_duplicates
from cartflow.llm.packing import assemble_sequences, pack_documents
from cartflow.llm.quality_rules import clean_documents
from cartflow.llm.queries import (
    MAX_COPIES,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    load_production_encoder,
)
from cartflow.scratch import stored
from cartflow.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are short, repetitive or lose too much text."""
    return clean_documents(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents."""
    return drop_common_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size. Repeated documents keep their ID."""
    return mix_sources(
        docs, round_robin_weights(SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token IDs that fill every sequence in the mix's proportions."""
    return pack_documents(docs, load_production_encoder()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory and return the chunks of the packed sequences."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Write the sequences of a corpus as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a folder for the sequences that doesn't exist yet"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
