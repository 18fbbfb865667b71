"""Tests for line-level, then document-level quality rules. The menus, banners and spam are synthetic."""

from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartflow.llm.quality_rules import (
    QualityRules,
    clean_documents,
    evaluate_document_quality,
    first_line_violation,
)
from cartflow.llm.queries import rule_verdicts
from tests.compare import assert_rows, assert_results_equal, get_physical_plan
from tests.llm.texts import (
    assert_input_columns_preserved,
    documents,
    make_documents,
    make_edge_case_documents,
    random_sentence,
    run_named_query,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
    )


def test_computes_metrics_for_edge_case_rows(spark):
    rows = make_edge_case_documents()
    evaluated = evaluate_document_quality(documents(spark, rows))
    assert_rows(
        evaluated.select(*METRIC_COLUMNS),
        [reference_metrics(doc_id, text) for doc_id, text, _ in rows],
    )
    assert_rows(
        evaluated.where("kept").select("doc_id"),
        [(None,), (5,), (7,), (7,), (8,), (8,)],
    )


@given(texts=st.lists(st.text("ab|é \n\r ", max_size=60), min_size=30, max_size=60))
def test_metrics_match_reference(spark, texts):
    evaluated = evaluate_document_quality(documents(spark, make_documents(texts)))
    assert_rows(
        evaluated.select(*METRIC_COLUMNS),
        [reference_metrics(*row) for row in enumerate(texts)],
    )


def test_line_rules_flag_violations_and_accept_prose(spark):
    expected_violations = {
        "Home | Shop | About us | Contact.": "navigation",
        "Start » Garden » Tools": "navigation",
        "This site uses COOKIES to serve you.": "boilerplate",
        "A heading": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "odd*** words### all$$$ over.": "punctuation",
        "Really?!": None,
        'She said: "It works."': None,
        "It ended here. And then a tail": None,
        "这是一个句子。": None,
        f"If a > b and b > c, {random_sentence(0, 30)}": None,
        f"Read the privacy policy, {random_sentence(1, 40)}": None,
        " \t": None,
    }
    lines = documents(spark, make_documents(expected_violations))
    assert_rows(
        lines.select("text", first_line_violation(col("text"))),
        list(expected_violations.items()),
    )


def test_word_count_repetition_and_text_loss_threshold_boundaries(spark):
    phrase = random_sentence("phrase", 15)
    seventy_chars = f"{'a' * 69}."
    expected_kept = {
        random_sentence(0, 49): False,
        random_sentence(0, 50): True,
        f"{phrase} {random_sentence(1, 30)} {phrase}": True,
        f"{phrase} {random_sentence(1, 29)} {phrase}": False,
    }
    evaluated = evaluate_document_quality(
        documents(spark, make_documents(expected_kept))
    )
    assert_rows(
        evaluated.select("doc_id", "kept"), list(enumerate(expected_kept.values()))
    )
    text_loss_docs = documents(
        spark,
        make_documents(
            f"{seventy_chars}\n{'b' * lost_chars}" for lost_chars in (30, 31)
        ),
    )
    evaluated = evaluate_document_quality(text_loss_docs, QualityRules(min_words=1))
    expected = [(30, False, True), (31, False, False)]
    assert_rows(evaluated.select("lost_chars", "base_failed", "kept"), expected)


def test_cleaning_removes_lines_and_documents_and_keeps_all_columns(spark):
    body = random_sentence(0, 60)
    texts = [f"Home | Shop | Help\n{body}\n\nClick here.", "Short.", None]
    docs = documents(spark, make_documents(texts))
    cleaned = clean_documents(docs)
    assert_rows(cleaned.select("doc_id", "text"), [(0, f"{body}\n")])
    assert_input_columns_preserved(cleaned, docs)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql_without_shuffles_or_python_udfs(
    spark, sample_dir
):
    report = rule_verdicts(spark, sample_dir)
    assert_results_equal(report, run_named_query(sample_dir, "rule_verdicts"))
    assert not any(
        operator in get_physical_plan(report)
        for operator in ("Exchange", "Python", "Arrow")
    )
