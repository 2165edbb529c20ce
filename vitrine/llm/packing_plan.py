"""Builds a bin-packing plan from a histogram of piece lengths.

The plan's size and cost depend on the sequence capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENTS = 3


class Pattern(NamedTuple):
    """A layout shared by `nb_sequences` sequences, as `runs` of (length, piece count)."""

    runs: tuple[tuple[int, int], ...]
    nb_sequences: int


class _PieceInventory:
    """Remaining piece counts by length, with an index of the sums reachable from those lengths.

    `_ways[k][total]` counts the ordered `k`-tuples of available lengths that sum to `total`.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._ways = np.zeros((_MAX_COMPLEMENTS + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(self.counts):
            self._reindex(length, +1)

    def _reindex(self, length: int, sign: int) -> None:
        """Add or remove a length, using the binomial expansion of (others + sign * x^length)^k."""
        for nb_pieces, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for power, coefficient in enumerate(coefficients, 1):
                sums = self._ways[nb_pieces, power * length :]
                sums += (
                    coefficient
                    * sign**power
                    * self._ways[nb_pieces - power, : len(sums)]
                )

    def complete(
        self, chosen: tuple[int, ...], gap: int, nb_pieces: int
    ) -> tuple[int, ...] | None:
        """Extend `chosen` with `nb_pieces` lengths that fill `gap` exactly, or return None.

        Lengths with the most remaining pieces are tried first.
        """
        if not self._ways[nb_pieces, gap]:
            return None
        if not nb_pieces:
            return chosen
        available = self.counts[: gap + 1] * (self._ways[nb_pieces - 1, gap::-1] > 0)
        if nb_pieces == 2:
            available = np.minimum(available, available[::-1])
        while available[length := int(available.argmax())]:
            if self.counts[length] > chosen.count(length):
                if solution := self.complete(
                    (*chosen, length), gap - length, nb_pieces - 1
                ):
                    return solution
            available[length] = 0
        return None

    def consume(self, lengths: tuple[int, ...]) -> Pattern:
        """Build as many sequences of these lengths as possible and deduct the pieces used."""
        required = Counter(lengths)
        nb_sequences = int(
            min(self.counts[length] // n for length, n in required.items())
        )
        for length, n in required.items():
            self.counts[length] -= n * nb_sequences
            if not self.counts[length]:
                self._reindex(length, -1)
        return Pattern(tuple(required.items()), nb_sequences)


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly `counts[length]` pieces of each length, 1 to `capacity`.

    In descending length order, each piece is combined with the fewest others (at most three) that
    fill its sequence exactly. Pieces with no exact complement fall back to best-fit decreasing.
    """
    inventory = _PieceInventory(counts, capacity)
    patterns = []
    for length in sorted(counts, reverse=True):
        for nb_pieces in range(_MAX_COMPLEMENTS + 1):
            while inventory.counts[length] and (
                lengths := inventory.complete((length,), capacity - length, nb_pieces)
            ):
                patterns.append(inventory.consume(lengths))
    remaining = {length: int(inventory.counts[length]) for length in counts}
    return [*patterns, *best_fit_decreasing(remaining, capacity)]


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Iterator[Pattern]:
    """Pack pieces by best-fit decreasing, filling sequences with the same layout in one step."""
    by_gap: dict[int, list[Pattern]] = defaultdict(list)
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap = min(
                (gap for gap in by_gap if gap >= length and by_gap[gap]),
                default=capacity,
            )
            runs, available = (
                by_gap[gap].pop() if by_gap[gap] else Pattern((), remaining)
            )
            per_sequence = min(gap // length, remaining)
            filled = min(available, remaining // per_sequence)
            by_gap[gap - per_sequence * length].append(
                Pattern((*runs, (length, per_sequence)), filled)
            )
            if runs and filled < available:
                by_gap[gap].append(Pattern(runs, available - filled))
            remaining -= per_sequence * filled
    return (pattern for patterns in by_gap.values() for pattern in patterns)
