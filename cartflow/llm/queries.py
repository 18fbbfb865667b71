"""Report queries that run each operator on a full stored corpus with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from cartflow.llm import (
    line_dedup,
    mixing,
    near_dedup,
    packing,
    passage_dedup,
    quality_rules,
)
from cartflow.llm.corpus import in_fold, read_documents, read_labels
from cartflow.llm.language import fit_language_model
from cartflow.llm.quality_model import QualityModel, fit_quality
from cartflow.llm.tokens import Encoder
from cartflow.llm.toxicity import ToxicityModel, fit_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1


def load_production_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the packing tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoder.from_file(os.path.join(directory, TOKENIZER_FILE), EOS_TOKEN_ID)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and whether it passes rule-based quality filtering."""
    return quality_rules.evaluate_document_quality(
        read_documents(spark, data_dir)
    ).drop("clean_text")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; report line counts and a digest of each result."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    kept_sha256 = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("row.doc_id", "n_lines", "n_dropped", kept_sha256)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    weight = mixing.round_robin_weights(SOURCE_WEIGHTS)
    plan = mixing.plan_mix(
        read_documents(spark, data_dir), weight, MIX_BUDGET, MAX_COPIES
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(
        read_documents(spark, data_dir), load_production_encoder()
    )
    ids_crc32 = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        ids_crc32,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the one kept."""
    return near_dedup.cluster_near_duplicates(read_documents(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated 400-byte passages; report the amount removed and a digest of each result."""
    return passage_dedup.drop_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    labels = read_labels(spark, data_dir).select(
        "doc_id", col("quality").alias("label")
    )
    return _predict_labels(docs, fit_quality(docs, labels.where(~held_out)), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_labels(spark, data_dir).select("doc_id", col("toxic").alias("label"))
    return _predict_labels(docs, fit_toxicity(docs, labels.where(~held_out)), held_out)


def language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out a fifth of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    prediction = fit_language_model(docs.where(~held_out)).identify(col("text"))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("verdict")
    ).select(
        "doc_id",
        "held_out",
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        size("verdict.mixture").alias("n_languages"),
    )


def _predict_labels(
    docs: DataFrame, model: QualityModel | ToxicityModel, held_out: Column
) -> DataFrame:
    score = model.score(col("text")).alias("score")
    scored = docs.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
