"""Deficit round-robin over token queues, in a closed form that tasks can evaluate at any offset.

Based on Shreedhar and Varghese, "Efficient Fair Queuing Using Deficit Round-Robin" (1996). In each
cycle, every non-empty queue earns its share of one window as credit and emits as many whole tokens
as its credit covers. The remainder, its deficit, carries over to the next cycle. A queue's
cumulative output is therefore its total credit rounded down, so a task can compute the deficits at
its own offset without coordinating with earlier tasks.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cartflow.llm.arrays import group_indices, positions_in_group, run_start_mask


@dataclass(frozen=True)
class Pieces:
    """Document slices: ``document`` index, offset in the document, length and output position."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    position: np.ndarray


@dataclass(frozen=True)
class RoundRobinScheduler:
    """Schedules queues of ``sizes`` tokens with positive ``weights`` into ``window``-token windows.

    A queue waits until its credit covers ``grain`` tokens. Once it is exhausted, its share of the
    window is redistributed to the other queues by weight.
    """

    sizes: np.ndarray
    weights: np.ndarray
    window: int
    grain: int = 1

    def served(self, queue: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after ``cycles`` cycles."""
        credit_levels, total_credits = self._dry_points
        credit_level = np.interp(cycles * self.window, total_credits, credit_levels)
        credit = (self.weights[queue] * credit_level).astype(np.int64)
        is_exhausted = credit_level >= self.sizes[queue] / self.weights[queue]
        return np.where(is_exhausted, self.sizes[queue], credit - credit % self.grain)

    def deal(
        self, queue: np.ndarray, queue_offset: np.ndarray, doc_tokens: np.ndarray
    ) -> Pieces:
        """Split documents into pieces, given each document's token offset in its queue.

        A piece ends at the end of its queue's turn or at a window boundary. Positions are global
        across all windows, and pieces are returned in the order of the documents' tokens.
        """
        doc_idx, cycle = self._cycles_with_turns(queue, queue_offset, doc_tokens)
        doc_queue = queue[doc_idx]
        doc_offset = queue_offset[doc_idx]
        turn_start = self.served(doc_queue, cycle)
        start = np.maximum(turn_start, doc_offset)
        length = (
            np.minimum(
                self.served(doc_queue, cycle + 1), doc_offset + doc_tokens[doc_idx]
            )
            - start
        )
        position = self._turn_positions(doc_queue, cycle) + start - turn_start
        non_empty = length > 0
        turns = Pieces(
            doc_idx[non_empty],
            (start - doc_offset)[non_empty],
            length[non_empty],
            position[non_empty],
        )
        return self._cut(turns)

    @cached_property
    def _dry_points(self) -> tuple[np.ndarray, np.ndarray]:
        """The credit per unit weight at which each queue is exhausted, and the total credit by then."""
        credit_levels = np.unique(np.append(self.sizes / self.weights, 0.0))
        return credit_levels, np.minimum(
            np.outer(credit_levels, self.weights), self.sizes
        ).sum(axis=1)

    def _cycles_with_turns(
        self, queue: np.ndarray, queue_offset: np.ndarray, doc_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a superset of the (document, cycle) pairs in which the document emits tokens.

        A low-weight queue waits many cycles per token, so its tokens are enumerated instead.
        """
        first_cycle = self._cycle_of(queue, queue_offset)
        cycle_counts = (
            self._cycle_of(queue, queue_offset + doc_tokens - 1) - first_cycle + 1
        )
        doc_idx = group_indices(np.minimum(cycle_counts, doc_tokens))
        step = positions_in_group(np.minimum(cycle_counts, doc_tokens))
        cycle = first_cycle[doc_idx] + step
        is_sparse = (cycle_counts > doc_tokens)[doc_idx]
        sparse_doc_idx = doc_idx[is_sparse]
        cycle[is_sparse] = self._cycle_of(
            queue[sparse_doc_idx], queue_offset[sparse_doc_idx] + step[is_sparse]
        )
        is_first = run_start_mask(doc_idx, cycle)
        return doc_idx[is_first], cycle[is_first]

    def _cycle_of(self, queue: np.ndarray, token_offset: np.ndarray) -> np.ndarray:
        """Find the cycle in which a queue emits a given token, using binary search."""
        cycle = np.zeros(len(token_offset), np.int64)
        for bit in reversed(
            range(int(self.sizes.sum() // self.window + 1).bit_length())
        ):
            cycle += (self.served(queue, cycle + (1 << bit)) <= token_offset) * (
                1 << bit
            )
        return cycle

    def _turn_positions(self, queue: np.ndarray, cycle: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted by all queues before a queue's turn in a cycle."""
        return sum(
            self.served(other, cycle + (other < queue))
            for other in range(len(self.sizes))
        )

    def _cut(self, turns: Pieces) -> Pieces:
        first_window = turns.position // self.window
        end = turns.position + turns.length
        window_counts = (end - 1) // self.window - first_window + 1
        turn_idx = group_indices(window_counts)
        window_start = (
            first_window[turn_idx] + positions_in_group(window_counts)
        ) * self.window
        position = np.maximum(window_start, turns.position[turn_idx])
        length = np.minimum(window_start + self.window, end[turn_idx]) - position
        start = turns.start[turn_idx] + position - turns.position[turn_idx]
        return Pieces(turns.document[turn_idx], start, length, position)
