"""Tests for passage deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartflow.llm import passage_dedup
from cartflow.llm.anchors import Segments
from cartflow.llm.arrays import TextBuffer
from cartflow.llm.passage_dedup import drop_repeated_passages
from cartflow.llm.queries import repeated_passage_removal
from cartflow.llm.suffix_sort import group_by_common_prefix
from tests.compare import assert_rows
from tests.llm.texts import (
    Document,
    documents,
    make_documents,
    make_edge_case_documents,
    random_sentence,
    replace_words,
)

RESULT_COLUMNS = ("doc_id", "n_bytes", "spans.start", "spans.end", "kept_bytes")


def sliding_windows(content: bytes, window: int) -> list[bytes]:
    return [
        content[offset : offset + window] for offset in range(len(content) - window + 1)
    ]


def reference_passage_dedup(rows: list[Document], window: int) -> list[tuple]:
    contents = [(text or "").encode() for _, text, _ in rows]
    digests = [
        [hashlib.md5(ngram).digest() for ngram in sliding_windows(text, window)]
        for text in contents
    ]
    counts = Counter(digest for doc_digests in digests for digest in doc_digests)
    results = []
    for (doc_id, _, _), content, doc_digests in zip(rows, contents, digests):
        duplicate_mask = bytearray(len(content))
        for offset, digest in enumerate(doc_digests):
            if counts[digest] > 1:
                duplicate_mask[offset : offset + window] = b"x" * window
        runs = list(re.finditer(b"x+", duplicate_mask))
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        span_bounds = [run.start() for run in runs], [run.end() for run in runs]
        results.append((doc_id, len(content), *span_bounds, kept_bytes))
    return results


@settings(max_examples=200)
@given(text=st.text("ab", min_size=20, max_size=200), depth=st.integers(8, 19))
def test_radix_sort_returns_tied_suffixes_in_order(text, depth):
    content = (text + text[:25]).encode()
    windows = sliding_windows(content, depth)
    suffixes = np.arange(len(windows))
    tied_suffixes, group_starts = group_by_common_prefix(
        TextBuffer.of(pa.array([content])), suffixes, suffixes * 0, depth
    )
    repeated = sorted(ngram for ngram in windows if windows.count(ngram) > 1)
    assert [windows[offset] for offset in tied_suffixes] == repeated
    assert [windows[offset] for offset in tied_suffixes[group_starts]] == sorted(
        set(repeated)
    )


@settings(max_examples=200)
@given(
    texts=st.lists(st.text("ab", max_size=90), min_size=1), window=st.integers(8, 30)
)
def test_segments_cover_each_window_once_with_consistent_keys_and_anchors(
    texts, window
):
    batch = TextBuffer.of(pa.array(texts))
    segments = Segments.of(batch, window)
    content = batch.data.tobytes()
    segment_windows = [
        (content[offset : offset + window], key, anchor - offset)
        for start, end, anchor, key in zip(
            segments.start, segments.end, segments.anchor, segments.key
        )
        for offset in range(start, end - window + 1)
    ]
    windows = [
        ngram for text in texts for ngram in sliding_windows(text.encode(), window)
    ]
    assert [ngram for ngram, _, _ in segment_windows] == windows
    assert len(set(segment_windows)) == len(set(windows))


def test_removed_passages_are_at_least_400_bytes_and_never_span_documents(spark):
    def make_ascii_text(seed: str, size: int) -> str:
        return random_sentence(seed, size, "abcdefgh")[:size]

    at_threshold = make_ascii_text("a", 400)
    below_threshold = make_ascii_text("b", 399)
    split_passage = make_ascii_text("c", 500)
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6{below_threshold}7",
        split_passage,
        split_passage[:250],
        split_passage[250:],
    ]
    result = drop_repeated_passages(
        documents(spark, make_documents(texts), partitions=1)
    )
    assert_rows(
        result.select("doc_id", "kept_text"), list(enumerate(["12", "34", *texts[2:]]))
    )


def test_handles_edge_case_rows_and_split_multibyte_character(spark):
    suffix = random_sentence("tail", 90)
    rows = [
        *make_edge_case_documents(),
        (20, f"é{suffix}", None),
        (21, f"ĩ{suffix}", None),
    ]
    result = drop_repeated_passages(documents(spark, rows))
    assert_rows(result.select(*RESULT_COLUMNS), reference_passage_dedup(rows, 400))
    assert_rows(
        result.where("doc_id = 20").select("kept_bytes", "kept_text"), [(b"\xc3", "�")]
    )


@pytest.mark.parametrize(
    ("session", "window"), [("spark", 400), ("cramped_spark", 37), ("spark", 8)]
)
def test_repartitioning_skewed_keys_does_not_change_results(
    request, monkeypatch, session, window
):
    monkeypatch.setattr(passage_dedup, "CROWDED_SEGMENTS", 3)
    rng = random.Random(0)
    passage = random_sentence("passage", 120)
    affixes = [random_sentence(seed, 30) for seed in range(25)]
    spans = [sorted(rng.sample(range(len(passage)), 2)) for _ in range(80)]
    texts = [
        rng.choice(affixes) + passage[start:end] + rng.choice(affixes)
        for start, end in spans
    ]
    texts += [replace_words(random_sentence("family", 200), i, 2) for i in range(20)]
    texts += [f"{i} {'la ' * (125 + i)}" for i in range(12)] + [
        random_sentence("copies", 90)
    ] * 9
    docs = documents(request.getfixturevalue(session), make_documents(texts))
    assert_rows(
        drop_repeated_passages(docs, window).select(*RESULT_COLUMNS),
        reference_passage_dedup(make_documents(texts), window),
    )


def test_empty_input_returns_no_rows_and_window_below_minimum_raises(spark):
    assert drop_repeated_passages(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 8"):
        drop_repeated_passages(documents(spark, []), window=7)


def test_report_matches_brute_force_reference(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = docs.select("doc_id", "text", "source").collect()
    assert_rows(
        repeated_passage_removal(spark, sample_dir),
        [
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(starts),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
            for doc_id, size, starts, _, kept_bytes in reference_passage_dedup(
                rows, 400
            )
        ],
    )
