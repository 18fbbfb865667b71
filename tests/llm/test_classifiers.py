"""Tests for the quality and toxicity classifiers. The low-quality and toxic texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from cartflow.llm.additive_model import BoostingConfig, fit_additive_model
from cartflow.llm.examples import sample_labelled_examples
from cartflow.llm.quality_model import FEATURES, fit_quality, extract_text_features
from cartflow.llm.queries import quality_scores, toxicity_scores
from cartflow.llm.toxicity import FtrlLearner, fit_toxicity, extract_hashed_features
from cartflow.operators.groups import create_small_dataframe
from tests.compare import assert_rows, assert_results_equal, to_records
from tests.llm.texts import (
    documents,
    make_documents,
    make_edge_case_documents,
    random_sentence,
)

REPORTS = [(quality_scores, "quality", 3, 1), (toxicity_scores, "toxic", 5, 0)]


def make_labels(spark, rows):
    return create_small_dataframe(spark, list(rows), "doc_id long, label int")


@pytest.mark.parametrize(("report", "label", "folds", "fold"), REPORTS)
def test_held_out_recall_is_high_for_both_classes(
    spark, large_sample_dir, report, label, folds, fold
):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    rows = to_records(report(spark, large_sample_dir).join(labels, "doc_id", "left"))
    for row in rows:
        assert row["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    for true_class in (0, 1):
        correct = [
            row["predicted"] == true_class
            for row in rows
            if row["held_out"] and row[label] == true_class
        ]
        assert np.mean(correct) > 0.9


@pytest.mark.parametrize(("report", "label", "folds", "fold"), REPORTS)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, sample_dir, tmp_path, report, label, folds, fold
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    for row in labels:
        row[label] ^= zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert_results_equal(report(spark, str(tmp_path)), report(spark, sample_dir))


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_fits_edge_case_rows_and_scores_each_independently(spark, fit):
    rows = make_edge_case_documents()
    docs = documents(spark, rows)
    labels = [
        (1, 0),
        (2, None),
        (None, 1),
        (5, 1),
        (6, 0),
        (7, 1),
        (7, 0),
        (8, 1),
        (-9, 0),
        (99, 1),
    ]
    model = fit(docs, make_labels(spark, labels))
    row_scores = [
        model.chances(pa.array([text], pa.string()))[0].as_py() for _, text, _ in rows
    ]
    assert all(0 < score < 1 for score in row_scores) and row_scores[0] == row_scores[1]
    scored = docs.select("doc_id", model.score(col("text")))
    assert_rows(
        scored,
        [(row[0], score) for row, score in zip(rows, row_scores)],
        tolerance=1e-6,
    )


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_empty_training_set_scores_one_half(spark, fit):
    model = fit(documents(spark, []), make_labels(spark, []))
    assert model.chances(pa.array(["some words", None])).to_pylist() == [0.5, 0.5]
    assert documents(spark, []).select(model.score(col("text"))).collect() == []


def test_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = documents(spark, make_documents(map(str, range(900))) * 2)
    labels = make_labels(
        spark, [(doc_id, label) for doc_id in range(900) for label in (0, 1, 1)]
    )
    sample = sample_labelled_examples(docs, labels, 50)
    assert (
        sample.where("label = 1").select("text").distinct().count()
        == sample.count()
        == 50
    )
    assert_results_equal(
        sample, sample_labelled_examples(docs.repartition(5), labels.repartition(2), 50)
    )


def test_text_features_match_hand_computed_values():
    (row,) = extract_text_features(pa.array(["GO go go go go!!\n1 | x.\n1 | x."]))
    char_counts = {
        "capitals": 2,
        "digits": 2,
        "full_stops": 2,
        "exclamations": 2,
        "bars": 2,
    }
    expected = dict.fromkeys(FEATURES, 0) | {
        name: count / 30 for name, count in char_counts.items()
    }
    word_counts = {
        "word_length": 20,
        "short_words": 10,
        "different_words": 6,
        "commonest_word": 3,
    }
    word_counts |= {"doubled_words": 2, "repeated_phrases": 1}
    expected |= {name: count / 11 for name, count in word_counts.items()}
    expected |= {
        "words": 11,
        "line_length": 28 / 3,
        "repeated_lines": 1 / 3,
        "finished_lines": 1,
    }
    assert dict(zip(FEATURES, row)) == pytest.approx(expected)


def test_additive_model_learns_non_monotonic_effect_and_pairwise_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (8000, 5))
    labels = (
        (np.abs(features[:, 0]) < 0.7) & (features[:, 1] * features[:, 3] > 0)
    ).astype(int)

    def accuracy(model) -> float:
        return np.mean((model.log_odds(features[6000:]) > 0) == labels[6000:])

    model = fit_additive_model(
        features[:6000], labels[:6000], BoostingConfig(pairs=1, pair_cycles=60)
    )
    assert model.terms[-1].features == (1, 3) and accuracy(model) > 0.95
    main_effect = model.terms[0].table
    assert main_effect[32] > max(main_effect[0], main_effect[-1]) + 1
    assert (
        accuracy(
            fit_additive_model(features[:6000], labels[:6000], BoostingConfig(pairs=0))
        )
        < 0.7
    )


@pytest.mark.parametrize("shard_bytes", [24 << 20, 60_000])
def test_toxicity_model_learns_word_order_with_sparse_weights(spark, shard_bytes):
    def make_text(i: int) -> str:
        first, last = ("you", "turnip") if i % 2 else ("turnip", "you")
        return f"{random_sentence(i, 15)} {first} {random_sentence(-i, 1)} {last} {random_sentence(i + 0.5, 15)}"

    docs = documents(spark, make_documents(map(make_text, range(800))))
    labels = make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(800)])
    model = fit_toxicity(docs, labels, FtrlLearner(shard_bytes=shard_bytes))
    scores = model.chances(pa.array(map(make_text, range(800, 900)))).to_pylist()
    assert [score > 0.5 for score in scores] == [False, True] * 50
    assert len(model.cells) < 100


def test_toxicity_features_ignore_case_and_punctuation_and_do_not_truncate():
    body = random_sentence(0, 5000)
    texts = ["«You», TURNIP…", "you turnip", body, f"{body} z"]
    offsets, indices, _ = extract_hashed_features(pa.array(texts))
    feature_sets = [set(indices[start:end]) for start, end in zip(offsets, offsets[1:])]
    assert feature_sets[0] == feature_sets[1] and feature_sets[2] < feature_sets[3]
