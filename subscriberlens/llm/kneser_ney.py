"""Two Kneser-Ney letter models, toxic and ordinary, that share their backoff counts.

Words are spelt in 32 symbols: the word boundary, the letters a to z and five
groups of other bytes. A symbol is predicted from the four before it in the word.
Each class discounts its own five-symbol counts and passes the discounted mass to
one shared model of shorter contexts, built from both classes, so an expression
that neither class has seen says nothing about either.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ORDER, BITS = 5, 5
_SYMBOL = np.array([27 + b % 5 for b in range(256)], np.uint8)
_SYMBOL[ord("a"):ord("z") + 1] = np.arange(1, 27)
_SYMBOL[ord(" ")] = 0
#: Lower-cases ASCII letters and turns other ASCII characters into spaces.
PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def spell(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The five-symbol grams of the words, packed into integers, and the word each belongs to.

    The last gram of a word predicts its end. Symbols before a word count as boundaries.
    """
    symbols = _SYMBOL[np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)].astype(np.int64)
    place = np.arange(len(symbols))
    ends = symbols == 0
    before = np.maximum.accumulate(np.where(ends, place, 0))[:-1]
    gram, age = symbols[1:].copy(), place[1:] - before
    for back in range(1, ORDER):
        earlier = np.zeros_like(gram)
        earlier[back - 1:] = symbols[:len(symbols) - back]
        gram |= np.where(age > back, earlier, 0) << (BITS * back)
    return gram, np.cumsum(ends)[:-1] - 1


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    """The value of each wanted key among ascending ``keys``."""
    if not len(keys):
        return np.zeros(len(wanted)) + otherwise
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


@dataclass(frozen=True)
class Contrast:
    """Log-likelihood of the toxic model minus that of the ordinary one, by gram, or by context for new grams."""

    gram: np.ndarray
    value: np.ndarray
    context: np.ndarray
    unseen: np.ndarray

    def of_words(self, words: list[bytes]) -> np.ndarray:
        """The difference summed over each word; a context new to both models adds nothing."""
        gram, word = spell(words)
        value = _found(self.gram, self.value, gram, np.nan)
        new = np.isnan(value)
        value[new] = _found(self.context, self.unseen, gram[new] >> BITS, 0.0)
        return np.bincount(word, value, len(words))


def _shared_backoff(gram: np.ndarray, discount: float) -> np.ndarray:
    """Probability of each gram's last symbol given the three before it, from continuation counts."""
    levels = []
    for order in range(ORDER - 1, 0, -1):
        gram, at, count = np.unique(gram & ((1 << (BITS * order)) - 1), return_inverse=True, return_counts=True)
        levels.append((at, gram, count))
    probability = np.full(1, 1 / 32)
    for depth, (_, gram, count) in enumerate(reversed(levels)):
        context = np.unique(gram >> BITS, return_inverse=True)[1]
        total, kinds = np.bincount(context, count)[context], np.bincount(context)[context]
        shorter = probability[levels[-depth][0]] if depth else probability
        probability = np.maximum(count - discount, 0) / total + discount * kinds / total * shorter
    return probability[levels[0][0]]


def contrast(gram: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, discount: float = 0.75) -> Contrast:
    """Build both models from the counts of each gram in toxic and in ordinary texts; ``gram`` ascends."""
    if not len(gram):
        return Contrast(gram, gram.astype(float), gram, gram.astype(float))
    backoff = _shared_backoff(gram, discount)
    contexts, context = np.unique(gram >> BITS, return_inverse=True)
    values, unseen = np.zeros(len(gram)), np.zeros(len(contexts))
    for count, sign in ((toxic, 1), (ordinary, -1)):
        total, kinds = np.bincount(context, count), np.bincount(context, count > 0)
        passed_on = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
        own = np.maximum(count - discount, 0) / np.maximum(total[context], 1)
        values += sign * np.log(own + passed_on[context] * backoff)
        unseen += sign * np.log(passed_on)
    return Contrast(gram, values.astype(np.float32), contexts, unseen.astype(np.float32))
