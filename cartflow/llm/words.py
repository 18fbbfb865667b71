"""Vectorized word splitting and hashing for batches of texts, without allocating word strings."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartflow.llm.arrays import (
    ODD_MULTIPLIER,
    TextBuffer,
    counts_to_offsets,
    positions_in_group,
    run_start_mask,
    mix64,
)

# UTF-8 prefixes of Latin-1 punctuation (two-byte sequences) and General Punctuation (three-byte).
_LATIN_1_MARK = 0xC2
_GENERAL_MARK = (0xE2, 0x80)


@dataclass(frozen=True)
class TextSpans:
    """Ordered byte spans in a batch of texts. Spans of text ``i`` start at index ``bounds[i]``."""

    texts: TextBuffer
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def where(cls, texts: TextBuffer, mask: np.ndarray) -> Self:
        """Find runs of bytes where ``mask`` is true. Spans never cross text boundaries."""
        is_continuation = np.zeros(len(mask) + 1, bool)
        is_continuation[1:-1] = mask[1:] & mask[:-1]
        is_continuation[texts.bounds] = False
        starts = np.flatnonzero(mask & ~is_continuation[:-1])
        ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
        return cls(texts, starts, ends - starts, np.searchsorted(starts, texts.bounds))

    @classmethod
    def between_spaces(cls, texts: TextBuffer) -> Self:
        """Split texts on ASCII whitespace."""
        data = texts.data
        return cls.where(
            texts, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        )

    @classmethod
    def of_letters(cls, column: pa.Array) -> Self:
        """Extract lowercased words, excluding digits and common punctuation."""
        texts = TextBuffer.of(pc.utf8_lower(column))
        data = texts.data
        is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
        latin1_idx = np.flatnonzero(data == _LATIN_1_MARK)
        general_idx = np.flatnonzero(
            (data[:-1] == _GENERAL_MARK[0]) & (data[1:] == _GENERAL_MARK[1])
        )
        is_letter[
            np.concatenate(
                [
                    latin1_idx,
                    latin1_idx + 1,
                    general_idx,
                    general_idx + 1,
                    general_idx + 2,
                ]
            )
        ] = False
        return cls.where(texts, is_letter)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.lengths)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and hashes of all ``width``-word shingles.

        A text with fewer words, but at least one, produces a single shingle.
        """
        counts = self.counts
        word_hashes = np.concatenate([self.hashes(), np.zeros(width, np.uint64)])
        positions = positions_in_group(counts)
        remaining = np.repeat(counts, counts) - positions
        combined = np.zeros(len(positions), np.uint64)
        for step in range(width):
            combined *= ODD_MULTIPLIER
            combined += word_hashes[step : step + len(positions)] * (remaining > step)
        shingle_counts = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return counts_to_offsets(shingle_counts), mix64(
            combined[(remaining >= width) | (positions == 0)]
        )


@dataclass(frozen=True)
class HashBags:
    """Sorted distinct ``hashes`` and their counts per text. Text ``i`` starts at ``bounds[i]``."""

    bounds: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, bounds: np.ndarray, hashes: np.ndarray) -> Self:
        """Count the occurrences of each hash within each text."""
        sorted_hashes = hashes.copy()
        for start, end in pairwise(bounds.tolist()):
            sorted_hashes[start:end].sort()
        is_run_start = np.append(run_start_mask(sorted_hashes), True)
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            np.searchsorted(run_starts, bounds),
            sorted_hashes[run_starts[:-1]],
            np.diff(run_starts),
        )
