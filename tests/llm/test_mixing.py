"""Tests for source mixing with systematic sampling."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cartflow.llm.mixing import (
    round_robin_weights,
    mix_sources,
    named_weights,
    plan_mix,
    with_source_targets,
)
from cartflow.llm.queries import source_mix
from cartflow.operators.groups import create_small_dataframe
from cartflow.session import clone_session
from tests.compare import (
    assert_rows,
    assert_results_equal,
    get_physical_plan,
    to_records,
    to_sorted_rows,
)
from tests.llm.texts import (
    assert_input_columns_preserved,
    documents,
    make_edge_case_documents,
    random_sentence,
    split_words,
)

WEIGHTS = (5, 2, 1)


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Compute targets by capping sources and redistributing the budget until none exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: WEIGHTS[i % 3] for i, name in enumerate(names)}
    capped: dict[str | None, float] = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2.0 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


NAMES = st.none() | st.text("aB木🙂￿", max_size=2)


@given(sizes=st.dictionaries(NAMES, st.integers(0, 3000), min_size=4, max_size=12))
def test_targets_match_iterative_reference(spark, sizes):
    sizes_df = create_small_dataframe(
        spark, list(sizes.items()), "source string, source_size long"
    )
    targets = with_source_targets(sizes_df, round_robin_weights(WEIGHTS), 1.5, 2)
    assert_rows(
        targets.select("source", "target"), list(reference_targets(sizes).items())
    )


def test_targets_match_reference_with_many_sources_and_partitions(spark):
    sizes = {f"host {i}": i**2 % 1009 for i in range(5000)} | {None: 10**6}
    no_coalesce_session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    sizes_df = create_small_dataframe(
        no_coalesce_session, list(sizes.items()), "source string, source_size long"
    )
    targets = with_source_targets(sizes_df, round_robin_weights(WEIGHTS), 1.5, 2)
    assert dict(targets.select("source", "target").collect()) == pytest.approx(
        reference_targets(sizes)
    )


def test_excess_budget_fills_positive_weight_sources_to_cap(spark):
    sizes_df = create_small_dataframe(
        spark, [("a", 10), ("b", 7), ("c", 5)], "source string, source_size long"
    )
    targets = with_source_targets(
        sizes_df, named_weights({"a": 0.1, "b": 3, "c": -1}), 9, 2
    )
    assert_rows(
        targets.select("source", "target"), [("a", 20.0), ("b", 14.0), ("c", 0.0)]
    )


def test_source_target_error_is_bounded_by_longest_document(spark, sample_dir):
    mix = source_mix(spark, sample_dir)
    by_source = defaultdict(list)
    for row in to_records(mix):
        by_source[row["source"]].append(row)
    targets = reference_targets(
        {name: sum(r["size"] for r in rows) for name, rows in by_source.items()}
    )
    for name, rows in by_source.items():
        rate = targets[name] / rows[0]["source_size"]
        assert rows[0]["target"] == pytest.approx(targets[name])
        assert all(abs(row["copies"] - rate) < 1 and row["copies"] <= 2 for row in rows)
        assert abs(sum(row["copies"] for row in rows) - rate * len(rows)) < 1
        error = abs(sum(row["taken"] for row in rows) - targets[name])
        assert error <= max(row["size"] for row in rows)
    assert not any(
        operator in get_physical_plan(mix) for operator in ("Python", "Arrow")
    )


def test_seeded_mix_is_deterministic_regardless_of_partitioning(spark):
    rows = [
        (i, random_sentence(i % 5, 5 + i % 5), "hot" if i % 3 else "cold")
        for i in range(400)
    ]
    other_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    mix = plan_mix(documents(spark, rows), lit(1))
    assert_results_equal(
        mix, plan_mix(documents(other_session, rows[::-1], partitions=7), lit(1))
    )
    assert to_sorted_rows(mix) != to_sorted_rows(
        plan_mix(documents(spark, rows), lit(1), seed=1)
    )


def test_edge_case_rows_are_sampled_according_to_plan(spark):
    rows = make_edge_case_documents()
    docs = documents(spark, rows)
    weight = round_robin_weights(WEIGHTS)
    plan = plan_mix(docs, weight, 1.5, keep=["doc_id", "text"]).collect()
    assert sorted(row.size for row in plan) == sorted(
        len(split_words(text)) for _, text, _ in rows
    )
    assert all(row.copies == 0 for row in plan if row.source_size == 0)
    mixed = mix_sources(docs, weight, 1.5)
    expected = [tuple(row.row) for row in plan for _ in range(row.copies)]
    assert_rows(mixed.select("doc_id", "text"), expected)
    assert_input_columns_preserved(mixed, docs)


def test_unweighted_source_is_dropped_and_its_budget_redistributed(spark):
    rows = [(i, "one two", source) for i, source in enumerate(["a", "b", None] * 10)]
    mixed = mix_sources(documents(spark, rows), named_weights({"a": 2, None: 1}))
    assert Counter(row.source for row in mixed.collect()) == {"a": 20, None: 10}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), lit(1)).isEmpty()
