"""Run all operators on megabyte-sized texts and invalid UTF-8. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cartflow.llm.fingerprints import compute_fingerprints
from cartflow.llm.language import fit_language_model
from cartflow.llm.line_dedup import drop_common_lines
from cartflow.llm.mixing import plan_mix
from cartflow.llm.near_dedup import cluster_near_duplicates
from cartflow.llm.packing import pack_documents
from cartflow.llm.passage_dedup import drop_repeated_passages
from cartflow.llm.quality_model import fit_quality
from cartflow.llm.quality_rules import evaluate_document_quality
from cartflow.llm.queries import load_production_encoder
from cartflow.llm.toxicity import fit_toxicity
from cartflow.operators.groups import create_small_dataframe
from cartflow.scratch import stored
from tests.compare import assert_rows

NUM_LINES = 100_000
ALTERNATING = "\n".join(
    f"Own line {line}.\nMenu." for line in range(NUM_LINES)
).encode()
CONTENTS = [ALTERNATING, b"a" * 1_000_000, b"Menu.\ncut \xff\xc3"]


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    """Return the three test documents in a DataFrame with a duplicate column name."""
    df = stored(
        create_small_dataframe(
            spark, list(enumerate(CONTENTS)), "doc_id long, text binary"
        )
    )
    return df.selectExpr(
        "doc_id",
        "string(text) AS text",
        "'web' AS source",
        "'en' AS lang",
        "1 AS x",
        "2 AS x",
    )


def assert_values(df: DataFrame, expression: str, expected: list) -> None:
    assert_rows(df.selectExpr("doc_id", expression), list(enumerate(expected)))


def test_native_operators_process_full_text(docs):
    word_counts = [4 * NUM_LINES, 1, 3]
    assert_values(evaluate_document_quality(docs), "n_words", word_counts)
    assert_values(
        plan_mix(docs, lit(1)).select("row.doc_id", "size"), "size", word_counts
    )
    assert_values(
        drop_common_lines(docs, 2), "size(split(text, '\n'))", [NUM_LINES, 1, 1]
    )
    assert_values(compute_fingerprints(docs), "length(fingerprint)", [256] * 3)


def test_dedup_and_packing_process_full_text(docs):
    assert_values(cluster_near_duplicates(docs), "class_id", [0, 1, 2])
    assert_values(
        drop_repeated_passages(docs), "kept_bytes", [ALTERNATING, b"", CONTENTS[2]]
    )
    pieces = pack_documents(docs, load_production_encoder())
    packed = pieces.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("packed"))
    assert_values(packed, "packed = doc_tokens", [True] * 3)


def test_models_fit_and_predict_on_extreme_inputs(docs):
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    text = col("text")
    for fit in (fit_quality, fit_toxicity):
        scored = docs.select("doc_id", fit(docs, labels).score(text).alias("score"))
        assert_values(scored, "score BETWEEN 0 AND 1", [True] * 3)
    predictions = docs.select(
        "doc_id", fit_language_model(docs).identify(text).alias("verdict")
    )
    assert_values(predictions, "verdict.lang", ["en"] * 3)
