"""Compute the document frequency of each word shingle across a corpus.

Texts are grouped into blocks. Each block pre-aggregates its shingle counts and sends each hash range
to one task, which sums the counts from all blocks and returns the shingles found in multiple texts.
Even a very common shingle thus costs one entry per block, and an entry is little more than a hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartflow.llm.arrays import (
    TextBuffer,
    to_binary_array,
    iter_chunk_slices,
    run_start_mask,
)
from cartflow.llm.words import HashBags, TextSpans
from cartflow.session import shuffle_partitions

# Target amount of text per hash range, roughly two million shingles.
_TEXT_BYTES_PER_RANGE = 12 << 20


def build_shingle_bags(texts: pa.Array, width: int) -> HashBags:
    """Return each text's bag of ``width``-word shingles, normalizing case and whitespace."""
    return HashBags.of(
        *TextSpans.between_spaces(TextBuffer.of(pc.utf8_lower(texts))).shingles(width)
    )


@dataclass(frozen=True)
class ShingleFrequencies:
    """Document frequency lookup for one block, built from :func:`find_shared_shingles` output."""

    shingles: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, block_rows: pa.Table) -> Self:
        """Build the lookup from a block's rows."""
        shingles = np.append(
            _binary_to_numpy(block_rows["shingles"], np.uint64), ~np.uint64(0)
        )
        order = np.argsort(shingles, kind="stable")
        return cls(
            shingles[order],
            np.append(_binary_to_numpy(block_rows["texts"], np.int64), 1)[order],
        )

    def look_up(self, shingles: np.ndarray) -> np.ndarray:
        """Return the document frequency of each given shingle from this block."""
        idx = np.searchsorted(self.shingles, shingles)
        return np.where(self.shingles[idx] == shingles, self.texts[idx], 1)


def find_shared_shingles(texts: DataFrame, width: int, total_bytes: int) -> DataFrame:
    """Compute each block's :class:`ShingleFrequencies` rows from ``block`` and ``text`` columns."""
    n_ranges = max(
        shuffle_partitions(texts.sparkSession), total_bytes // _TEXT_BYTES_PER_RANGE
    )
    schema = "block long, shingles binary, texts binary"
    count_shingles = partial(
        _count_shingles_by_block, width, np.uint64((2**64 - 1) // n_ranges)
    )
    partial_counts = texts.select("block", "text").mapInArrow(
        count_shingles, f"range long, {schema}"
    )
    return partial_counts.groupBy("range").applyInArrow(_merge_shingle_counts, schema)


def _binary_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return TextBuffer.of(column.combine_chunks()).data.view(dtype)


def _count_shingles_by_block(
    width: int, range_size: np.uint64, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = np.asarray(batch["block"])
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(blocks)), len(blocks)]
        ):
            texts = batch["text"][start:end]
            chunk_hashes = [
                build_shingle_bags(texts[chunk], width).hashes
                for chunk in iter_chunk_slices(texts)
            ]
            shingles, counts = np.unique(
                np.concatenate(chunk_hashes), return_counts=True
            )
            range_ids = (shingles // range_size).astype(np.int64)
            offsets = np.flatnonzero(np.append(run_start_mask(range_ids), True))
            yield pa.record_batch(
                {
                    "range": range_ids[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, blocks[start]),
                    "shingles": to_binary_array(offsets, shingles),
                    "texts": to_binary_array(offsets, counts.astype(np.int32)),
                }
            )


def _merge_shingle_counts(counted: pa.Table) -> pa.Table:
    shingle_buffer = TextBuffer.of(counted["shingles"].combine_chunks())
    shingles = shingle_buffer.data.view(np.uint64)
    _, shingle_ids = np.unique(shingles, return_inverse=True)
    doc_frequencies = np.bincount(
        shingle_ids, _binary_to_numpy(counted["texts"], np.int32)
    ).astype(np.int64)[shingle_ids]
    shared_idx = np.flatnonzero(doc_frequencies > 1)
    offsets = np.searchsorted(shared_idx, shingle_buffer.bounds // 8)
    columns = {
        "block": counted["block"],
        "shingles": to_binary_array(offsets, shingles[shared_idx]),
        "texts": to_binary_array(offsets, doc_frequencies[shared_idx]),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)
