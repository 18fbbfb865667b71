"""Tests for weighted MinHash near-duplicate detection against an all-pairs reference."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cartflow.llm import linking
from cartflow.llm.arrays import mix64
from cartflow.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from cartflow.llm.queries import near_duplicates
from cartflow.llm.weighted_minhash import sample
from cartflow.operators.groups import create_small_dataframe
from cartflow.scratch import ScratchSpace
from tests.compare import assert_rows
from tests.llm.texts import (
    Document,
    assert_input_columns_preserved,
    documents,
    make_documents,
    make_edge_case_documents,
    random_sentence,
    replace_words,
    split_words,
)


def shingles(text: str) -> Counter:
    words = split_words(text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def reference_clusters(rows: list[Document]) -> list[tuple]:
    """Return each row's ID and the minimum ID in its cluster, using all-pairs similarity."""
    bags = {text or "": shingles(text or "") for _, text, _ in rows}
    doc_freq = Counter(shingle for bag in bags.values() for shingle in bag)
    idf = {
        shingle: math.log1p(len(bags) / count**0.5)
        for shingle, count in doc_freq.items()
    }
    totals = {
        text: sum(idf[s] * n for s, n in bag.items()) for text, bag in bags.items()
    }
    shared = {text: {s for s in bag if doc_freq[s] > 1} for text, bag in bags.items()}
    clusters = {text: {text} for text in bags}
    for a, b in combinations(bags, 2):
        intersection = sum(
            idf[s] * min(bags[a][s], bags[b][s]) for s in shared[a] & shared[b]
        )
        if (
            intersection
            and intersection / (totals[a] + totals[b] - intersection) >= 0.8
        ):
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )

    def get_min_doc_id(texts: set[str]) -> int | None:
        ids = (
            doc_id
            for doc_id, text, _ in rows
            if doc_id is not None and (text or "") in texts
        )
        return min(ids, default=None)

    return [(doc_id, get_min_doc_id(clusters[text or ""])) for doc_id, text, _ in rows]


def make_near_duplicates() -> list[Document]:
    """Build many variants above and below the similarity threshold, an edit chain, and shared passages."""
    base = random_sentence("base", 200)
    passage = random_sentence("passage", 100)
    chain = [random_sentence("chain", 200)]
    for step in range(12):
        chain.append(replace_words(chain[-1], step, 3))
    variants = [replace_words(base, i, 1 + i % 6) for i in range(120)]
    overlapping = [f"{passage} {random_sentence(i, 3 + 2 * i)}" for i in range(25)]
    reformatted = base.upper().replace(" ", "\n ")
    return make_documents(
        [
            *variants,
            *chain,
            *overlapping,
            *[base] * 60,
            reformatted,
            "a b",
            "A  b",
            "a c",
        ]
    )


def test_collision_rate_approximates_weighted_jaccard_similarity():
    weights_a = np.array([0.2, 9.0, 3.5, 1.0])
    weights_b = np.array([0.9, 4.0, 3.5, 30.0])
    trials = 20_000
    items = mix64(np.arange(4 * trials, dtype=np.uint64))
    bounds = np.arange(trials + 1) * 4
    log_weight_arrays = [
        np.log(np.tile(weights, trials), dtype=np.float32)
        for weights in (weights_a, weights_b)
    ]
    samples = [
        sample(bounds, items, log_weights, seed=5) for log_weights in log_weight_arrays
    ]
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(samples[0] == samples[1]) == pytest.approx(similarity, abs=0.01)


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_clusters_match_all_pairs_reference(request, monkeypatch, session):
    monkeypatch.setattr(linking, "TILE_LOAD", 20_000)
    rows = make_near_duplicates()
    clusters = cluster_near_duplicates(
        documents(request.getfixturevalue(session), rows)
    )
    expected = reference_clusters(rows)
    assert_rows(
        clusters, [(doc_id, min_id, doc_id == min_id) for doc_id, min_id in expected]
    )


@pytest.mark.parametrize("tile_load", [2500, 250_000])
def test_links_bucket_members_when_none_match_the_leader(spark, monkeypatch, tile_load):
    monkeypatch.setattr(linking, "TILE_LOAD", tile_load)
    shingle_ids = {node: node % 3 for node in range(12)} | {12: 99}
    weights = {node: 0.9 + node / 200 for node in shingle_ids}
    rows = [
        (node, 1.0, weight, 1, [shingle_ids[node]], [weight], [7])
        for node, weight in weights.items()
    ]
    with ScratchSpace(spark) as scratch:
        vectors = scratch.take(
            create_small_dataframe(spark, rows, linking.VECTOR_SCHEMA)
        )
        clusters = linking.families(scratch, vectors, 0.8)
    assert_rows(clusters, [(node, node % 3) for node in range(3, 12)])


def test_skips_comparisons_between_pages_sharing_a_template(spark, monkeypatch):
    """Pages 0-299 are too dissimilar to match directly; 300 is the bare template, 301 an unrelated leader."""
    probe_nodes, original_links = [], linking._links

    def spy_links(scratch, members, *args):
        probe_nodes.append({row.node for row in members.where("asks").collect()})
        return original_links(scratch, members, *args)

    monkeypatch.setattr(linking, "_links", spy_links)
    pages = [(node, 100.0, 0.85, 1, [1], [85.0], [7 + node % 2]) for node in range(300)]
    rows = [
        *pages,
        (300, 86.0, 85 / 86, 1, [1], [85.0], [7]),
        (301, 9.0, 1.0, 1, [2], [9.0], [7]),
    ]
    with ScratchSpace(spark) as scratch:
        vectors = scratch.take(
            create_small_dataframe(spark, rows, linking.VECTOR_SCHEMA)
        )
        clusters = linking.families(scratch, vectors, 0.8)
    assert_rows(clusters, [(node, 0) for node in range(2, 301, 2)])
    assert probe_nodes[-1] == {300}


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    rows = [
        *make_edge_case_documents(),
        (20, replace_words(random_sentence("no id", 80), 0, 1), None),
    ]
    docs = documents(spark, rows)
    assert_rows(cluster_near_duplicates(docs).drop("kept"), reference_clusters(rows))
    deduplicated = drop_near_duplicates(docs)
    assert_rows(
        deduplicated.select("doc_id"),
        [(doc_id,) for doc_id in (-9, 1, 3, 5, 6, 7, 8, 8, 20)],
    )
    assert_input_columns_preserved(deduplicated, docs)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_report_matches_all_pairs_reference(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected = reference_clusters(docs.select("doc_id", "text", "source").collect())
    assert_rows(near_duplicates(spark, sample_dir).drop("kept"), expected)
