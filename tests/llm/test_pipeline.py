"""Tests for the pipeline from raw documents to packed sequences. The low-quality text is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from cartflow.scratch import stored
from tests.compare import assert_results_equal
from tests.llm.test_packing import assert_all_packed
from tests.llm.texts import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_documents,
    random_sentence,
    replace_words,
)

SIGNATURE = "Sent from a made-up phone."
CLEAN = {doc_id: random_sentence(doc_id, 120) for doc_id in range(100, 130)}
ROWS = [
    *make_edge_case_documents(),
    *[
        (doc_id, f"{text}\n{SIGNATURE}", f"site {doc_id % 3}")
        for doc_id, text in CLEAN.items()
    ],
    (200, CLEAN[100], "web"),
    (201, replace_words(CLEAN[101], 0, 1), "web"),
    (202, "buy now. " * 60, "web"),
    (203, random_sentence(203, 80).replace(" ", " | "), "web"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    raw = docs = documents(spark, ROWS)
    stage_outputs = {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = stored(stage(spark, docs, str(tmp_path)))
        assert_input_columns_preserved(docs, raw)
        stage_outputs[name] = [
            tuple(row) for row in docs.select("doc_id", "text", "source").collect()
        ]

    def count_doc_ids(name: str) -> Counter:
        return Counter(doc_id for doc_id, _, _ in stage_outputs[name])

    assert count_doc_ids("quality_rules") == Counter(
        [None, 5, 7, 7, 8, 8, *CLEAN, 200, 201]
    )
    assert count_doc_ids("line_dedup") == count_doc_ids("quality_rules")
    assert CLEAN.items() <= {row[:2] for row in stage_outputs["line_dedup"]}
    assert count_doc_ids("near_dedup") == Counter([None, 5, 7, 8, 8, *CLEAN])
    assert set(stage_outputs["source_mix"]) <= set(stage_outputs["near_dedup"])
    assert max(Counter(stage_outputs["source_mix"]).values()) == 2
    pieces = pack(spark, docs, str(tmp_path))
    assert_all_packed(pieces.collect(), stage_outputs["source_mix"], 2048)

    raw.write.parquet(f"{tmp_path}/documents.parquet")
    assert_results_equal(corpus_pipeline.run(spark, str(tmp_path)), pieces)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input_and_null_rows(spark, name, stage):
    assert stage(spark, documents(spark, []), "").count() == 0
    null_docs = documents(spark, [(None, None, None)] * 2).withColumn(
        "lang", col("source")
    )
    expected_counts = {
        "quality_rules": 0,
        "line_dedup": 2,
        "near_dedup": 1,
        "source_mix": 0,
        "packing": 2,
    }
    assert len(stage(spark, null_docs, "").collect()) == expected_counts[name]
