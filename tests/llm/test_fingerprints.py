"""Tests for document fingerprinting with consistent weighted sampling."""

import math
import statistics
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartflow.llm.expressions import text_or_empty, split_into_words
from cartflow.llm.fingerprints import compute_fingerprints, fingerprint_similarity
from cartflow.operators.groups import create_small_dataframe
from tests.compare import assert_rows, get_physical_plan
from tests.llm.texts import (
    documents,
    make_documents,
    make_edge_case_documents,
    random_sentence,
    split_words,
)


def xxhash64(content: bytes, seed: int = 42) -> int:
    return xxhash.xxh64_intdigest(content, seed)


def reference_sample(weights: Counter, sample_index: int) -> tuple[str, int]:
    """Return the sampled (word, step) pair using the published formulas, without pruning any words."""
    scores, (band, offset) = {}, divmod(sample_index, 16)
    for word, weight in weights.items():
        term_hash = xxhash64(
            struct.pack("<i", band),
            xxhash64(struct.pack("<Q", xxhash64(word.encode()))),
        )
        first, second = (
            xxhash64(struct.pack("<Q", term_hash ^ (2 * offset + i))) for i in (0, 1)
        )
        fields = [
            (second, 2**32),
            (first, 2**32),
            (first >> 32, 2**16),
            (first >> 48, 2**16),
        ]
        draws = [-math.log((bits % size + 0.5) / size) for bits, size in fields]
        r, c = draws[0] + draws[1], draws[2] + draws[3]
        beta = draws[0] / r
        t = math.floor(math.log(weight) / r + beta)
        scores[word, t] = c / (math.exp(r * (t - beta)) * math.exp(r))
    return min(scores, key=scores.get)


def compute_similarities(spark, pairs: list[tuple[str, str]]) -> list[float]:
    texts = [text for pair in pairs for text in pair]
    rows = compute_fingerprints(documents(spark, make_documents(texts))).collect()
    fingerprints = {texts[row.doc_id]: row.fingerprint for row in rows}
    pairs_df = create_small_dataframe(
        spark,
        [(fingerprints[a], fingerprints[b]) for a, b in pairs],
        "a string, b string",
    )
    return [
        value
        for (value,) in pairs_df.select(
            fingerprint_similarity(col("a"), col("b"))
        ).collect()
    ]


def test_sample_collisions_match_reference(spark):
    common = random_sentence("common", 300)
    pairs = [
        (
            f"{common} {'the ' * 10 * i} {random_sentence(i, 50)}",
            f"{'the ' * 90} {common} {common[: i * 99]}",
        )
        for i in range(8)
    ]
    word_counts = [[Counter(split_words(text)) for text in pair] for pair in pairs]
    assert compute_similarities(spark, pairs) == [
        statistics.mean(
            reference_sample(a, k) == reference_sample(b, k) for k in range(64)
        )
        for a, b in word_counts
    ]


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    weights = [
        ((1, 1, 0), (0, 1, 1)),
        ((9, 1, 2), (3, 1, 6)),
        ((200, 5, 1), (160, 5, 0)),
    ]

    def make_text(trial: int, counts: tuple[int, ...]) -> str:
        return "".join(f"w{trial}-{word} " * count for word, count in enumerate(counts))

    pairs = [
        (make_text(trial, a), make_text(trial, b))
        for a, b in weights
        for trial in range(100)
    ]
    estimates = compute_similarities(spark, pairs)
    for i, (a, b) in enumerate(weights):
        similarity = sum(map(min, a, b)) / sum(map(max, a, b))
        rate = statistics.mean(estimates[100 * i : 100 * i + 100])
        assert rate == pytest.approx(similarity, abs=0.02)


def test_edge_case_rows_each_get_one_fingerprint_based_only_on_words(spark):
    rows = make_edge_case_documents()
    docs = documents(spark, rows).withColumn(
        "words", F.xxhash64(split_into_words(text_or_empty()))
    )
    fingerprints = compute_fingerprints(
        docs, keep=["doc_id", "words", "weight", "fingerprint"]
    )
    assert_rows(
        fingerprints.select("doc_id", "weight"),
        [(row[0], "own weight") for row in rows],
    )
    distinct_pairs = {(row.words, row.fingerprint) for row in fingerprints.collect()}
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len(set(dict(distinct_pairs).values()))
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, sample_dir):
    assert compute_fingerprints(documents(spark, [])).isEmpty()
    plan = get_physical_plan(
        compute_fingerprints(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.rindex("Exchange") < plan.index("partial_min") and "Python" not in plan
