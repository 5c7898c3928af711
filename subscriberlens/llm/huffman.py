"""Canonical length-limited Huffman codes over integer ids, packed and unpacked with numpy.

A canonical code follows from the code lengths alone: ids are ordered by length
and then by value, and each takes the next free code word. Codes are written from
the highest bit down into big-endian 64-bit words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHECKPOINT_EVERY = 128


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Bits for each symbol, at most ``longest``, for the least total length (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols do not fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    coins = counts[order].astype(np.float64)
    row, single = coins, [np.ones(n, bool)]
    for _ in range(longest - 1):
        packages = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([coins, packages])
        merged = np.argsort(both, kind="stable")
        row = both[merged]
        single.append(merged < n)
    lengths, take = np.zeros(n, np.uint8), 2 * n - 2
    for is_coin in reversed(single):
        coins_taken = int(is_coin[:take].sum())
        lengths[order[:coins_taken]] += 1
        take = 2 * (take - coins_taken)
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Code lengths and words by id, and the table that maps the next ``longest`` bits to an id."""

    length: np.ndarray
    word: np.ndarray
    longest: int
    table_id: np.ndarray
    table_length: np.ndarray


def codebook(ids: np.ndarray, lengths: np.ndarray) -> Codebook:
    """The canonical code of ``ids`` with the given bit lengths."""
    order = np.lexsort((ids, lengths))
    ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
    longest = int(lengths.max(initial=1))
    widths = np.int64(1) << (longest - lengths)
    starts = np.cumsum(widths) - widths
    size = int(ids.max(initial=0)) + 1
    length, word = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
    length[ids], word[ids] = lengths, starts >> (longest - lengths)
    table_id, table_length = np.zeros(1 << longest, np.uint32), np.ones(1 << longest, np.int64)
    used = int(widths.sum())
    table_id[:used], table_length[:used] = np.repeat(ids, widths), np.repeat(lengths, widths)
    return Codebook(length, word, longest, table_id, table_length)


def pack(ids: np.ndarray, code: Codebook) -> tuple[bytes, np.ndarray]:
    """The coded ids, and the bit offset of every ``CHECKPOINT_EVERY``-th id."""
    if not len(ids):
        return b"", np.zeros(0, np.uint32)
    length, word = code.length[ids], code.word[ids]
    start = np.cumsum(length) - length
    cell, room = (start >> np.uint64(6)).astype(np.int64), np.uint64(64) - (start & np.uint64(63))
    spilt = np.flatnonzero(length > room)
    over = length[spilt] - room[spilt]
    left = np.where(length > room, 0, room - length)
    value = word << left
    value[spilt] = word[spilt] >> over
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    packed = np.zeros(len(first) + 2, np.uint64)
    packed[:len(first)] = np.bitwise_or.reduceat(value, first)
    packed[cell[spilt] + 1] |= word[spilt] << (np.uint64(64) - over)
    size = -(-int(start[-1] + length[-1]) // 8)
    return packed.astype(">u8").tobytes()[:size], start[::CHECKPOINT_EVERY].astype(np.uint32)


def unpack(packed: bytes, checkpoints: np.ndarray, n: int, code: Codebook) -> np.ndarray:
    """The ``n`` ids of a packed block; all stretches between checkpoints advance together."""
    cells = np.frombuffer(packed + bytes(24 - len(packed) % 8), ">u8").astype(np.uint64)
    at, last = checkpoints.astype(np.int64), 64 * (len(cells) - 2)
    out = np.empty((CHECKPOINT_EVERY, len(at)), np.uint32)
    for row in out:
        cell, bit = at >> 6, (at & 63).astype(np.uint64)
        ahead = (cells[cell] << bit) | (cells[cell + 1] >> np.uint64(1) >> (np.uint64(63) - bit))
        key = (ahead >> np.uint64(64 - code.longest)).astype(np.int64)
        row[:] = code.table_id[key]
        at = np.minimum(at + code.table_length[key], last)
    return out.T.ravel()[:n]
