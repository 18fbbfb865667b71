"""Split texts into overlapping segments so that identical windows get the same segment key.

A window's anchor (minimizer) is the position, among its leading positions, whose next eight bytes
have the lowest hash, as in Schleimer et al., "Winnowing" (2003). It depends only on the window's
content. Adjacent windows usually share an anchor, and each such run forms a segment. The segment
key is a hash of its core: the bytes starting at the anchor that are guaranteed to lie within every
window with that anchor.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cartflow.llm.arrays import ODD_MULTIPLIER, TextBuffer, run_start_mask

# Number of windows per chunk when finding anchors, sized to keep the arrays in the CPU cache.
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64(2**24 - 1)


def get_anchor_range(window_size: int) -> int:
    """Return the anchor candidate count: a power of two leaving a third of the window as core."""
    return 1 << (min(2 * window_size // 3, window_size - 7).bit_length() - 1)


@dataclass(frozen=True)
class Segments:
    """Per-segment arrays of ``text`` index, ``start``, ``end``, ``anchor`` and hash ``key``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, window_size: int) -> Self:
        """Build segments covering each window once, with offsets relative to the whole buffer."""
        anchor_range = get_anchor_range(window_size)
        change_offsets, anchors = _find_anchor_changes(
            texts, len(texts.data) - window_size + 1, anchor_range
        )
        start_limits = np.maximum(texts.bounds[1:] - window_size + 1, texts.bounds[:-1])
        boundaries = np.unique(
            np.concatenate([change_offsets, texts.bounds, start_limits])
        )
        text_indices = np.searchsorted(texts.bounds, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < start_limits[text_indices]
        start = boundaries[:-1][in_bounds]
        end = boundaries[1:][in_bounds] + window_size - 1
        anchor = anchors[np.searchsorted(change_offsets, start, "right") - 1]
        # Hash in chunks too, since a text of one repeated character has an anchor at every byte.
        anchor_chunks = np.split(anchor, range(_STRIDE, len(anchor), _STRIDE))
        core_size = window_size - anchor_range + 1
        key = np.concatenate(
            [
                texts.hashes(chunk, np.full(len(chunk), core_size))
                for chunk in anchor_chunks
            ]
        )
        return cls(text_indices[in_bounds], start, end, anchor, key.view(np.int64))


def _find_anchor_changes(
    texts: TextBuffer, num_windows: int, anchor_range: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor changes, and the corresponding anchors."""
    change_offsets = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    positions = np.arange(_STRIDE + anchor_range, dtype=np.uint64)
    for offset in range(0, num_windows, _STRIDE):
        hashes = (
            texts.octets[offset : min(offset + _STRIDE, num_windows) + anchor_range - 1]
            * ODD_MULTIPLIER
        )
        minimizers = (hashes & ~_POSITION_MASK) | positions[: len(hashes)]
        for level in range(anchor_range.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        change_offsets.append(offset + run_starts)
        anchors.append(
            offset + (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
        )
    is_new = run_start_mask(np.concatenate(anchors))
    return np.concatenate(change_offsets)[is_new], np.concatenate(anchors)[is_new]
