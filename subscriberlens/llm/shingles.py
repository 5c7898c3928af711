"""Word shingles of texts as 64-bit hashes, and b-bit MinHash signatures of their sets."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash

SHINGLE_WORDS = 4
#: A signature has CHUNKS x CHUNK_SIZE one-byte values.
CHUNKS, CHUNK_SIZE, CHUNK_ERRORS = 5, 6, 2
#: Largest number of differing values at which some chunk is sure to differ in at most CHUNK_ERRORS.
MAX_DISTANCE = CHUNKS * (CHUNK_ERRORS + 1) - 1
FINE_SIZE = 512
#: Sets of at most so many shingles also get fingerprints.
FINGERPRINT_SETS = 1024
_MAX_WORDS = 1_000_000


def _odd(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 62, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


_PLACE, _MIN = _odd(SHINGLE_WORDS, 11), _odd(CHUNKS * CHUNK_SIZE, 12)
_FINE = _odd(FINE_SIZE, 13)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Shingler:
    """Turns texts into ascending arrays of distinct shingle hashes, remembering the hashes of words."""

    def __init__(self) -> None:
        self._known: dict[bytes, int] = {}

    def shingles(self, text: bytes) -> np.ndarray:
        """Hashes of the distinct four-word shingles; a shorter text is one shingle, an empty one has none.

        ASCII capitals are lower-cased, and words end at ASCII white space.
        """
        words, known = text.lower().split(), self._known
        if len(words) < SHINGLE_WORDS:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)] if words else [], np.uint64)
        if len(known) > _MAX_WORDS:
            known = self._known = {}
        for word in set(words):
            if word not in known:
                known[word] = xxhash.xxh3_64_intdigest(word)
        word = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = len(words) - SHINGLE_WORDS + 1
        total = np.zeros(n, np.uint64)
        for place, factor in enumerate(_PLACE):
            total += _mixed(word[place:place + n] * factor)
        return np.unique(_mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One byte of the smallest remixed hash, for each of the signature's hash functions."""
    least = np.array([(shingles * factor).min() for factor in _MIN], np.uint64)
    return (_mixed(least) >> np.uint64(56)).astype(np.uint8)


def fine_signature(shingles: np.ndarray) -> np.ndarray:
    """A signature of FINE_SIZE bytes, for telling pairs near the limit apart."""
    least = np.full(FINE_SIZE, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1000):
        least = np.minimum(least, (shingles[at:at + 1000, None] * _FINE).min(axis=0))
    return (_mixed(least) >> np.uint64(56)).astype(np.uint8)


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """Ascending distinct 16-bit ends of the hashes; none for a set of more than FINGERPRINT_SETS."""
    return np.unique(shingles.astype(np.uint16)) if len(shingles) <= FINGERPRINT_SETS else np.empty(0, np.uint16)


def most_shared(one: np.ndarray, size: int, other: np.ndarray) -> int:
    """Upper bound of the shingles that two sets share, by their fingerprints and the first set's size.

    Shared shingles have shared fingerprints, and no more of them fall together than
    in the whole first set.
    """
    return len(np.intersect1d(one, other, assume_unique=True)) + size - len(one)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of each signature; two signatures within MAX_DISTANCE share at least one.

    Of the chunks, one has at most CHUNK_ERRORS differing values by the pigeonhole
    principle. Leaving out every possible choice of that many values from every chunk gives
    the keys.
    """
    keys = []
    for chunk in range(CHUNKS):
        for kept in combinations(range(CHUNK_SIZE), CHUNK_SIZE - CHUNK_ERRORS):
            key = np.full(len(signatures), len(keys), np.int64)
            for value in kept:
                key = key << 8 | signatures[:, chunk * CHUNK_SIZE + value]
            keys.append(key)
    return np.stack(keys, axis=1)
