"""Tests for line-level deduplication across documents."""

import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartflow.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from cartflow.llm.queries import common_line_removal
from tests.compare import assert_rows, assert_results_equal
from tests.llm.texts import (
    Document,
    assert_input_columns_preserved,
    documents,
    make_documents,
    make_edge_case_documents,
    run_named_query,
)


def key_of(line: str) -> str:
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
    )


def reference_line_dedup(rows: list[Document], min_documents: int) -> list[tuple]:
    texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    docs_by_key = defaultdict(set)
    for doc_id, text in texts:
        for key in filter(None, map(key_of, text.split("\n"))):
            docs_by_key[key].add((doc_id, text))

    def should_keep(line: str) -> bool:
        return len(docs_by_key[key_of(line)]) < min_documents

    return [
        (doc_id, "\n".join(filter(should_keep, text.split("\n"))))
        for doc_id, text in texts
    ]


@given(texts=st.lists(st.text("aAéÉ \r\n ", max_size=14), min_size=30, max_size=60))
def test_deduplicated_texts_match_reference(spark, texts):
    rows = make_documents(texts)
    deduplicated = drop_common_lines(documents(spark, rows), min_documents=3)
    assert_rows(deduplicated.select("doc_id", "text"), reference_line_dedup(rows, 3))


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_handles_edge_case_rows_and_high_frequency_line(request, session):
    rows = make_edge_case_documents() + [
        (100 + i, f"own {i}\n Menu\nmenu", "web") for i in range(300)
    ]
    docs = documents(request.getfixturevalue(session), rows)
    deduplicated = drop_common_lines(docs, min_documents=2)
    assert_rows(deduplicated.select("doc_id", "text"), reference_line_dedup(rows, 2))
    assert_input_columns_preserved(deduplicated, docs)


def test_threshold_counts_documents_not_occurrences(spark):
    texts = ["nine\nten"] * 9 + ["ten", "often\n" * 20]
    deduplicated = drop_common_lines(documents(spark, make_documents(texts)))
    assert_rows(deduplicated.select("text"), [("nine",)] * 9 + [("",), (texts[-1],)])


def test_keep_first_preserves_first_occurrence(spark):
    docs = documents(
        spark, [(2, "a\nb", None), (1, "c\nA\na", None), (3, "b\na", None)]
    )
    deduplicated = drop_common_lines(docs, min_documents=2, keep_first=True)
    assert_rows(deduplicated.select("doc_id", "text"), [(1, "c\nA"), (2, "b"), (3, "")])


def test_bitmap_run_length_encodes_kept_lines(spark):
    bitmaps = build_keep_bitmaps(
        documents(spark, make_documents(["x\na\nb\nx\nx\nc", "x"])), min_documents=2
    )
    runs = bitmaps.select(
        "document.doc_id", "n_dropped", "kept_runs.start", "kept_runs.length"
    )
    assert_rows(runs, [(0, 3, [1, 5], [2, 1]), (1, 1, [], [])])


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, sample_dir):
    assert_results_equal(
        common_line_removal(spark, sample_dir),
        run_named_query(sample_dir, "common_line_removal"),
    )
