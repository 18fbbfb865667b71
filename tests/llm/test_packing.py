"""Tests for tokenization and deficit round-robin sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from cartflow.llm import packing
from cartflow.llm.packing import assemble_sequences, pack_documents
from cartflow.llm.queries import TOKENIZER_FILE, packed_pieces
from cartflow.llm.round_robin import RoundRobinScheduler
from cartflow.llm.tokens import Encoder
from cartflow.session import clone_session
from tests.compare import assert_results_equal
from tests.llm.texts import (
    Document,
    documents,
    make_documents,
    make_edge_case_documents,
    random_sentence,
)


@cache
def encoder(name: str = TOKENIZER_FILE) -> Encoder:
    return Encoder.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}", end_id=1)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def encode_tokens(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def assert_contiguous(pieces: list[Row], window: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, window)
        assert 0 < piece.length <= window - piece.offset
        position += piece.length


def assert_all_packed(pieces: list[Row], rows: list[Document], window: int) -> None:
    assert_contiguous(pieces, window)
    reassembled = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = reassembled[piece.doc_id, piece.source, piece.doc_tokens, piece.copy]
        assert piece.start == len(ids)
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    actual = Counter((key[0], tuple(ids), key[1]) for key, ids in reassembled.items())
    assert actual == Counter(
        (doc_id, tuple(encode_tokens(text)), source) for doc_id, text, source in rows
    )


PARTS = [
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "\x1c",
    "'s",
    "a",
    "the",
    "ж",
    "1",
    "!",
    "<|endoftext|>",
]
TEXTS = st.none() | st.text() | st.lists(st.sampled_from(PARTS)).map("".join)


@settings(max_examples=300)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_on_full_text(name, texts):
    encoded = encoder(name).encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == [
        encode_tokens(text, name) for text in texts
    ]


@pytest.mark.parametrize("grain", [1, 3])
def test_scheduler_matches_deficit_round_robin_simulation(grain):
    sizes, window = [301, 17, 194], 16
    remaining = list(sizes)
    deficits = [Fraction(0)] * 3
    expected = []
    while any(remaining):
        for queue, size in enumerate(sizes):
            deficits[queue] += Fraction(window * size, sum(sizes))
            quota = deficits[queue] // grain * grain
            num_tokens = (
                remaining[queue] if deficits[queue] >= remaining[queue] else quota
            )
            expected += [
                (queue, size - remaining[queue] + token) for token in range(num_tokens)
            ]
            remaining[queue], deficits[queue] = (
                remaining[queue] - num_tokens,
                deficits[queue] - num_tokens,
            )
    scheduler = RoundRobinScheduler(
        np.array(sizes), np.array(sizes, float), window, grain
    )
    queue, offsets = np.array(expected).T
    pieces = scheduler.deal(queue, offsets, np.ones_like(offsets))
    assert pieces.position.tolist() == list(range(sum(sizes)))


def test_scheduling_cost_scales_with_source_size_not_corpus_size():
    sizes = np.array([10**13, 500])
    scheduler = RoundRobinScheduler(sizes, sizes.astype(float), 2048, grain=100)
    pieces = scheduler.deal(np.array([1]), np.array([0]), np.array([500]))
    assert pieces.length.sum() == 500
    assert set(np.round(pieces.position / 10**12)) == {2, 4, 6, 8, 10}


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = make_edge_case_documents()
    assert_all_packed(
        pack_documents(documents(spark, rows), encoder(), 256).collect(), rows, 256
    )


MIXED_SOURCE_ROWS = [
    (i, random_sentence(i, 20 + i % 90), "abbccc"[i % 6]) for i in range(240)
]


def tokens_by_sequence(pieces: list[Row]) -> list[Counter]:
    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece.sequence_id][piece.source] += piece.length
    return [token_counts[sequence_id] for sequence_id in sorted(token_counts)]


def test_sequences_match_corpus_mix_regardless_of_partitioning(spark):
    pieces = pack_documents(documents(spark, MIXED_SOURCE_ROWS), encoder(), 128)
    sequences = tokens_by_sequence(pieces.collect())
    totals = sum(sequences, Counter())
    for token_counts in sequences[:-1]:
        assert all(
            abs(token_counts[name] - 128 * totals[name] / totals.total()) <= 3
            for name in "abc"
        )
    other_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert_results_equal(
        pieces,
        pack_documents(
            documents(other_session, MIXED_SOURCE_ROWS[::-1], 7), encoder(), 128
        ),
    )


def test_weights_are_respected_and_rebalanced_when_a_source_is_exhausted(spark):
    pieces = pack_documents(
        documents(spark, MIXED_SOURCE_ROWS), encoder(), 128, {"a": 6}
    ).collect()
    assert_all_packed(pieces, MIXED_SOURCE_ROWS, 128)
    sequences = tokens_by_sequence(pieces)
    assert sequences[5] == {"a": 96, "b": 16, "c": 16}
    assert sequences[len(sequences) // 2] == {"b": 64, "c": 64}
    assert sequences[-2] == {"c": 128}
    with pytest.raises(ValueError, match="positive"):
        pack_documents(documents(spark, MIXED_SOURCE_ROWS), encoder(), weights={"a": 0})


def test_sources_beyond_max_queues_share_an_overflow_queue(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 4)
    rows = [(i, random_sentence(i, 30), f"site {i % 11}") for i in range(60)]
    pieces = pack_documents(documents(spark, rows), encoder(), 64, grain=8)
    assert_all_packed(pieces.collect(), rows, 64)


def test_small_source_keeps_explicit_weight_when_max_queues_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    rows = [(i, random_sentence(i, 30), f"site {i % 6}") for i in range(36)]
    rows += [
        (36, random_sentence(36, 400), "large"),
        (37, random_sentence(37, 20), "small"),
    ]
    pieces = pack_documents(
        documents(spark, rows), encoder(), 100, {"small": 3}
    ).collect()
    assert_all_packed(pieces, rows, 100)
    first = tokens_by_sequence(pieces)[0]
    assert [first["small"], first["large"]] == pytest.approx([30, 10], abs=2)


@pytest.mark.parametrize(("words", "padding"), [(19, 0), (20, 11)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    text = " the" * words
    pieces = pack_documents(documents(spark, make_documents([text])), encoder(), 16)
    first, last = (
        assemble_sequences(pieces, 16, pad_id=7).orderBy("sequence_id").collect()
    )
    assert first.input_ids + last.input_ids == encode_tokens(text) + [7] * padding
    assert sum(last.piece_lengths) == words + 1 - 16


def test_empty_input_returns_no_rows(spark):
    assert assemble_sequences(pack_documents(documents(spark, []), encoder())).isEmpty()


def test_report_covers_every_token_in_corpus(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ids = {row.doc_id: np.array(encode_tokens(row.text), "<u4") for row in rows}
    pieces = packed_pieces(spark, sample_dir).collect()
    assert_contiguous(pieces, 2048)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
