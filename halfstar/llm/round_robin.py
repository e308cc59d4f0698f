"""Deficit round-robin (Shreedhar and Varghese, 1995) over token queues, resumable at any round.

Each round adds a quantum to every queue's credit: its weighted share of the round among the non-empty queues. The
queue then sends as many whole tokens as its credit covers and carries the remaining fraction over as its deficit.
Quanta are proportional to the weights, so a queue's credit is its weight times a shared *virtual clock*, which speeds
up whenever a queue is exhausted. A task can compute the deficits of any round from the clock without replaying earlier
rounds, so carrying deficits across partitions only takes a schedule of a few numbers per queue.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import changes, concat_ranges

# Floating-point tolerance: credit this close to a whole token is enough to send it.
EPSILON = 1e-9

TURNS_PER_BATCH = 2**17


class TokenRuns(NamedTuple):
    """Contiguous token ranges, sorted by their start offset in a queue or in the output."""

    starts: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Schedule:
    """A piecewise-linear virtual clock: phase ``i`` starts at ``first_rounds[i]`` with ``clocks[i]`` and ``speeds[i]``.

    Queues flagged ``is_late`` are served only after the clock stops, earning their weight in credit each round.
    """

    totals: np.ndarray
    weights: np.ndarray
    is_late: np.ndarray
    first_rounds: np.ndarray
    clocks: np.ndarray
    speeds: np.ndarray

    @classmethod
    def plan(
        cls, totals: Sequence[int], weights: Sequence[float], round_tokens: float
    ) -> "Schedule":
        """Schedule queues of ``totals`` tokens by weight. Zero-weight queues are served last, weighted by size."""
        totals, weights = np.array(totals, np.int64), np.array(weights, float)
        is_late = (weights == 0) | (totals == 0)
        weights[is_late] = totals[is_late] * (
            round_tokens / max(1, totals[is_late].sum())
        )
        finish_order = sorted(
            np.flatnonzero(~is_late), key=lambda queue: totals[queue] / weights[queue]
        )
        first_rounds, clocks, speeds = [0], [0.0], []
        for queue, active_weight in zip(
            finish_order, np.cumsum(weights[finish_order[::-1]])[::-1]
        ):
            while (credit := weights[queue] * clocks[-1] + EPSILON) < totals[queue]:
                speeds.append(round_tokens / active_weight)
                n_rounds = math.ceil(
                    (totals[queue] - credit) / (weights[queue] * speeds[-1])
                )
                first_rounds.append(first_rounds[-1] + n_rounds)
                clocks.append(clocks[-1] + n_rounds * speeds[-1])
        return cls(
            totals,
            weights,
            is_late,
            np.array(first_rounds),
            np.array(clocks),
            np.array([*speeds, 0.0]),
        )

    def first_quantum(self, queue: int) -> float:
        return self.weights[queue] * (1 if self.is_late[queue] else self.speeds[0])

    def place(self, queue: int, runs: TokenRuns) -> TokenRuns:
        """Map a queue's token runs to their output positions, splitting them at turn boundaries."""
        rounds = self._rounds_around(queue, runs)
        batch_size = 1 + TURNS_PER_BATCH // len(self.totals)
        turn_batches = [
            self._play(queue, rounds[i : i + batch_size])
            for i in range(0, len(rounds), batch_size)
        ]
        turn_starts, turn_ends, output_offsets = np.concatenate(turn_batches, axis=1)

        ends = runs.starts + runs.lengths
        first_turns = np.searchsorted(turn_starts, runs.starts, "right") - 1
        n_turns = np.searchsorted(turn_starts, ends) - first_turns
        turns = concat_ranges(first_turns, n_turns)
        starts = np.maximum(np.repeat(runs.starts, n_turns), turn_starts[turns])
        ends = np.minimum(np.repeat(ends, n_turns), turn_ends[turns])
        return TokenRuns(
            output_offsets[turns] + starts - turn_starts[turns], ends - starts
        )

    def _play(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the queue start, queue end and output offset of each non-empty turn in the given rounds."""
        before = self._sent(rounds)
        after = self._sent(rounds + 1)
        output_offsets = after[:, :queue].sum(axis=1) + before[:, queue:].sum(axis=1)
        return np.array([before[:, queue], after[:, queue], output_offsets])[
            :, before[:, queue] < after[:, queue]
        ]

    def _sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent before each round: its total credit minus its deficit."""
        phases = np.searchsorted(self.first_rounds, rounds, "right") - 1
        clock = (
            self.clocks[phases]
            + (rounds - self.first_rounds[phases]) * self.speeds[phases]
        )
        late_rounds = np.maximum(rounds - self.first_rounds[-1], 0)
        credit = (
            self.weights * np.where(self.is_late, late_rounds[:, None], clock[:, None])
            + EPSILON
        )
        return np.minimum(credit, self.totals).astype(np.int64)

    def _rounds_around(self, queue: int, runs: TokenRuns) -> np.ndarray:
        """Return the rounds in which the runs are sent, plus adjacent rounds to guard against rounding errors."""

        def estimate_rounds(positions: np.ndarray) -> np.ndarray:
            virtual_time = (positions + 1 - EPSILON) / self.weights[queue]
            is_late = self.is_late[queue]
            stop_round = self.first_rounds[-1]
            return (
                stop_round + virtual_time
                if is_late
                else np.interp(virtual_time, self.clocks, self.first_rounds)
            ).astype(np.int64)

        start_rounds = estimate_rounds(runs.starts)
        last_rounds = estimate_rounds(runs.starts + runs.lengths - 1)
        if (last_rounds - start_rounds).sum() > runs.lengths.sum():
            start_rounds = last_rounds = estimate_rounds(concat_ranges(*runs))
        rounds = np.sort(
            concat_ranges(start_rounds - 1, last_rounds - start_rounds + 3)
        )
        return rounds[changes(rounds) & (rounds >= 0)]
