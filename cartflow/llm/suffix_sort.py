"""Most-significant-digit (MSD) radix sort of suffixes by a fixed-length prefix."""

from collections.abc import Iterator

import numpy as np

from cartflow.llm.arrays import TextBuffer, run_start_mask

DIGIT_BYTES = 8


def group_by_common_prefix(
    texts: TextBuffer, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes that share their first ``depth`` bytes, dropping singleton groups.

    ``suffixes`` are offsets into the text buffer, and ``buckets`` holds their bucket ids from
    earlier passes. Returns indices into ``suffixes``, sorted by bucket and prefix, and a mask of
    group starts. Each pass sorts every group by one more digit; singletons are already in their
    final position and are excluded from later passes.
    """
    indices = np.argsort(buckets)
    is_group_start = run_start_mask(buckets[indices])
    starts = suffixes[indices]
    for offset in _digit_offsets(depth):
        tied = _non_singleton_mask(is_group_start)
        if not tied.all():
            indices = indices[tied]
            is_group_start = is_group_start[tied]
            starts = starts[tied]
        digits = texts.octets[offset:][starts]
        splits = np.flatnonzero(run_start_mask(digits) & ~is_group_start)
        if len(splits):
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[splits]] = True
            to_sort = np.flatnonzero(needs_sort[group_ids])
            order = to_sort[
                np.lexsort((digits[to_sort].byteswap(), group_ids[to_sort]))
            ]
            indices[to_sort], starts[to_sort] = indices[order], starts[order]
            is_group_start[to_sort] |= run_start_mask(digits[order])
    tied = _non_singleton_mask(is_group_start)
    return indices[tied], is_group_start[tied]


def _non_singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))


def _digit_offsets(depth: int) -> Iterator[int]:
    """Yield digit offsets. The last digit may overlap the previous one to stay within ``depth``."""
    yield from range(0, depth - DIGIT_BYTES, DIGIT_BYTES)
    yield depth - DIGIT_BYTES
