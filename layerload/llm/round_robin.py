"""Deficit round-robin scheduling of token queues (Shreedhar and Varghese, 1996), with one round per window.

Queues are served in order. Each is credited a weighted share of the window's remaining capacity, emits as many whole
tokens as its credit allows, and carries the deficit over to the next window. The last queue gets all the remaining
capacity, so windows are filled exactly. Queues are served in the order in which they are exhausted, so an exhausted
queue's share is redistributed to the others by weight.

Credits use exact integer arithmetic, so the deficits after any number of windows can be computed with a division.
Each partition can therefore resume the schedule at any window without waiting for the preceding windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

# Weights are normalized to this sum, which leaves 30 bits for the number of tokens served in one batch.
_WEIGHT_SUM = 1 << 32
_TOKENS_PER_BATCH = 1 << 24


class SourceQueue(NamedTuple):
    source: str | None
    tokens: int
    weight: int
    weight_from_here: int
    tokens_after: int


class DeficitRoundRobin:
    """The schedule for sources given as (name, number of tokens, positive weight). ``queues`` is the order of turns."""

    def __init__(self, sources: Sequence[tuple[str | None, int, float]], window: int):
        if not 1 <= window <= _TOKENS_PER_BATCH:
            raise ValueError(f"a window holds between 1 and {_TOKENS_PER_BATCH} tokens")
        total = sum(Fraction(weight) for _, _, weight in sources)
        scaled = [
            (name, size, max(int(Fraction(weight) / total * _WEIGHT_SUM), 1))
            for name, size, weight in sources
        ]
        scaled.sort(
            key=lambda source: (
                Fraction(source[1], source[2]),
                source[0] is None,
                source[0],
            ),
            reverse=True,
        )
        self.window, self.queues = window, []
        weight_after = tokens_after = 0
        for name, size, weight in scaled:
            self.queues.append(
                SourceQueue(name, size, weight, weight_after + weight, tokens_after)
            )
            weight_after = weight_after + weight
            tokens_after = tokens_after + size
        self.queues.reverse()

    def window_of(self, queue_index: int, position: int) -> int:
        """Return the index of the window that contains a queue's token at ``position``."""
        target = self.queues[queue_index]
        capacity = min(
            -(-(position + 1) * target.weight_from_here // target.weight),
            position + 1 + target.tokens_after,
        )
        for queue in reversed(self.queues[:queue_index]):
            weight_after = queue.weight_from_here - queue.weight
            capacity = min(
                (capacity - 1) * queue.weight_from_here // weight_after + 1,
                capacity + queue.tokens,
            )
        return (capacity - 1) // self.window

    def turns(
        self, queue_index: int, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the turns in which a queue emits its tokens in the range ``[start, stop)``.

        The arrays hold each turn's window index, its offset in that window, and the queue position of its first token.
        """
        batches = []
        last_window = self.window_of(queue_index, stop - 1)
        while start < stop:
            first_window = self.window_of(queue_index, start)
            offsets, emitted = self._serve(
                queue_index,
                first_window,
                min(last_window - first_window + 1, _TOKENS_PER_BATCH // self.window),
            )
            active = np.flatnonzero(np.diff(emitted))
            batches.append((first_window + active, offsets[active], emitted[active]))
            start = int(emitted[-1])
        return tuple(np.concatenate(column) for column in zip(*batches, strict=True))

    def _serve(
        self, queue_index: int, first_window: int, num_rounds: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Simulate ``num_rounds`` rounds from ``first_window`` for the queues up to and including ``queue_index``.

        Returns that queue's offset in each window and its cumulative token count before each window and after the last.
        """
        capacity = np.arange(first_window, first_window + num_rounds + 1) * self.window
        emitted = 0
        for queue in self.queues[: queue_index + 1]:
            capacity = capacity - emitted
            initial_credit, deficit = divmod(
                int(capacity[0]) * queue.weight, queue.weight_from_here
            )
            credit = (
                initial_credit
                + (deficit + (capacity - capacity[0]) * queue.weight)
                // queue.weight_from_here
            )
            emitted = np.minimum(
                np.maximum(credit, capacity - queue.tokens_after), queue.tokens
            )
        return self.window - np.diff(capacity), emitted
