"""Array helpers for the code that runs inside tasks, on one batch of texts at a time."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Texts are worked through in portions of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 20

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The masks that keep the first 0 to 8 bytes of a little-endian number.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers: the last step of the generator SplitMix64."""
    mixed = (numbers ^ (numbers >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Chances from log odds."""
    return np.exp(-np.logaddexp(0, -log_odds))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of these sizes, each item's group."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_group(counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of these sizes, each item's place in its group."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def group_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sums of consecutive groups along the last axis, 0 for an empty group."""
    sums = np.zeros((*values.shape[:-1], len(bounds) - 1), dtype)
    filled = np.flatnonzero(np.diff(bounds))
    sums[..., filled] = np.add.reduceat(values, bounds[filled], axis=-1, dtype=dtype)
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each item differs from the one before it in any key. The first one does."""
    heads = np.ones(len(keys[0]), bool)
    heads[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return heads


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive groups of values as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Consecutive groups of values as a column of their bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bounds and the values of a column of lists."""
    return counts_to_offsets(np.asarray(pc.list_value_length(lists))), np.asarray(
        pc.list_flatten(lists)
    )


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of about ``size`` bytes. No text is ever cut."""
    ends = np.cumsum(
        np.asarray(pc.binary_length(texts).fill_null(0)) + 1, dtype=np.int64
    )
    starts = np.flatnonzero(run_start_mask(ends // size))
    return (slice(*ends) for ends in pairwise([*starts.tolist(), len(texts)]))


def make_text_udf(
    function: Callable[..., pa.Array], result_type: str, size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """A column function from one on arrays, which gets texts and any other columns in portions."""

    def in_portions(*columns: pa.Array) -> pa.Array:
        parts = iter_chunk_slices(columns[0], size)
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    return arrow_udf(in_portions, result_type)


@dataclass(frozen=True)
class TextBuffer:
    """Texts or byte strings end to end: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.

    ``octets[p]`` is the little-endian number made of the eight bytes from position ``p`` on.
    """

    data: np.ndarray
    bounds: np.ndarray
    octets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """The bytes of a column, in which null counts as empty."""
        strings = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        size = bounds[-1] - bounds[0]
        padded = np.zeros(size + 8, np.uint8)
        padded[:size] = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
        octets = np.ndarray(size + 1, "<u8", padded, strides=(1,))
        return cls(padded[:size], bounds - bounds[0], octets)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each stretch."""
        counts = (lengths + 7) // 8
        skipped = 8 * positions_in_group(counts)
        left = np.repeat(lengths, counts) - skipped
        parts = (
            self.octets[np.repeat(starts, counts) + skipped]
            & BYTE_PREFIX_MASKS[np.minimum(left, 8)]
        )
        parts += left.astype(np.uint64) * ODD_MULTIPLIER
        return group_sums(mix64(parts), counts_to_offsets(counts), np.uint64)
