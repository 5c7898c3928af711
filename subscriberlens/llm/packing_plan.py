"""Packing plan for pieces of known lengths: a configuration linear program over their histogram.

A pattern is a multiset of lengths that fits one sequence. The program asks for
the fewest sequences whose patterns hold every length as often as it occurs. It is
solved by multiplicative weights: each length has a price that falls as it is
packed, and each step adds the pattern of highest total price, found by knapsack
dynamic programming. Rounding takes whole multiples of those patterns; what is left
is packed largest first. The work depends on the capacity and not on the
number of pieces.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

#: Prices start at this power of the length, so that long pieces are placed while short ones are left to fill up.
LONG_FIRST = 1.2


def best_pattern(price: np.ndarray, capacity: int) -> Counter[int]:
    """Lengths of highest total price that fit ``capacity``; ``price[l]`` is the price of length l, -inf if absent."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = price[1:room + 1] + best[room - 1::-1][:room]
        at = int(options.argmax())
        if options[at] > best[room - 1]:
            best[room], last[room] = options[at], at + 1
        else:
            best[room] = best[room - 1]
    pattern: Counter[int] = Counter()
    room = capacity
    while room > 0:
        if last[room]:
            pattern[int(last[room])] += 1
            room -= int(last[room])
        else:
            room -= 1
    return pattern


def solve(demand: np.ndarray, steps: int = 250, rate: float = 0.5) -> list[tuple[Counter[int], float]]:
    """Patterns with the number of sequences for each, fractional, that pack no length more often than it occurs."""
    capacity, left = len(demand) - 1, demand.astype(np.float64)
    value = (np.arange(len(demand)) / capacity) ** LONG_FIRST
    weight, solution = np.ones(len(demand)), []
    for _ in range(steps):
        open_lengths = left > 0.5
        if not open_lengths.any():
            break
        pattern = best_pattern(np.where(open_lengths, weight * value, -np.inf), capacity)
        items, times = np.array(list(pattern)), np.array(list(pattern.values()))
        most = (left[items] / times).min()
        packed = max(most * rate, min(most, 1.0))
        solution.append((pattern, packed))
        left[items] -= packed * times
        weight[items] *= np.exp(-rate * packed * times / np.maximum(demand[items], 1))
    return solution


def largest_first(left: np.ndarray) -> tuple[Counter[int], int]:
    """A pattern that takes the largest length that fits, again and again, and how often it can be used."""
    present, room = np.flatnonzero(left), len(left) - 1
    pattern: Counter[int] = Counter()
    while (at := int(np.searchsorted(present, room, "right")) - 1) >= 0:
        length = int(present[at])
        count = min(room // length, int(left[length]))
        pattern[length] += count
        room -= count * length
        present = present[:at]
    return pattern, min(int(left[length]) // count for length, count in pattern.items())


def plan(histogram: np.ndarray, steps: int = 250) -> np.ndarray:
    """Where every piece goes, for ``histogram[l]`` pieces of each length l up to the capacity.

    Each row stands for pieces of one length with consecutive ranks: length, first
    rank, pieces per sequence, sequences, first sequence, offset in the sequence.
    """
    left, rows, sequence = histogram.astype(np.int64), [], 0
    used = np.zeros_like(left)

    def place(pattern: Counter[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append((length, used[length], count, times, sequence, offset))
            used[length] += count * times
            left[length] -= count * times
            offset += count * length
        sequence += times

    if left[-1]:
        place(Counter({len(left) - 1: 1}), int(left[-1]))
    for pattern, amount in solve(left, steps):
        if (times := min(int(amount), *(int(left[length]) // count for length, count in pattern.items()))) > 0:
            place(pattern, times)
    while left.any():
        place(*largest_first(left))
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def look_up(rows: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces given by length and rank among the pieces of that length."""
    starts = rows[:, 0] * (1 << 48) + rows[:, 1]
    row = rows[np.searchsorted(starts, lengths * (1 << 48) + ranks, "right") - 1]
    nth = ranks - row[:, 1]
    return row[:, 4] + nth // row[:, 2], row[:, 5] + nth % row[:, 2] * lengths
