"""Counts that describe one text, taken from its UTF-8 bytes in a few passes.

Words are maximal runs of characters other than space, tab, newline, vertical
tab, form feed and carriage return, the characters ``bytes.split`` splits on.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
WINDOW = 5


class TextCounts(NamedTuple):
    n_bytes: int
    n_words: int
    word_chars: int
    n_symbols: int
    n_lines: int
    n_dup_lines: int
    n_repeat_words: int
    n_distinct_words: int
    n_upper: int
    n_lower: int
    n_digits: int
    n_marks: int
    n_stutters: int


def _of(characters: bytes) -> np.ndarray:
    return np.frombuffer(characters, np.uint8)


_SYMBOLS, _SPACES = _of(SYMBOLS), _of(WHITE_SPACE)
_MARKS = _of(b"!?.,;:'\"()-")


def count_text(text: bytes) -> TextCounts:
    """All counts of one text; an empty text has zeros."""
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    continuation_bytes = int(seen[0x80:0xC0].sum())
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    index = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
    return TextCounts(
        n_bytes=len(text),
        n_words=len(words),
        word_chars=len(text) - continuation_bytes - int(seen[_SPACES].sum()),
        n_symbols=int(seen[_SYMBOLS].sum()),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeated_words(ids, len(index)),
        n_distinct_words=len(index),
        n_upper=int(seen[65:91].sum()),
        n_lower=int(seen[97:123].sum()),
        n_digits=int(seen[48:58].sum()),
        n_marks=int(seen[_MARKS].sum()),
        n_stutters=int((ids[1:] == ids[:-1]).sum()),
    )


def repeated_words(word: np.ndarray, distinct: int) -> int:
    """Words that lie in a five-word window found twice or more, the first included.

    ``word`` numbers the words from 0 to ``distinct`` - 1. Windows are compared
    exactly: the numbers are packed into one integer, through ranks of pairs where
    five would not fit 64 bits.
    """
    n = len(word)
    if n <= WINDOW or distinct == n:
        return 0
    pair = word[:-1] * distinct + word[1:]
    if distinct ** WINDOW < 2 ** 63:
        four = pair[:-2] * distinct ** 2 + pair[2:]
    else:
        pair = np.unique(pair, return_inverse=True)[1]
        four = np.unique(pair[:-2] * n + pair[2:], return_inverse=True)[1]
    window = four[:-1] * distinct + word[4:]
    ordered = np.sort(window)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    repeated = np.isin(window, twice)
    covered = np.zeros(n, bool)
    for k in range(WINDOW):
        covered[k:k + len(repeated)] |= repeated
    return int(covered.sum())


def features(counts: TextCounts) -> list[float]:
    """The counts as nearly bell-shaped numbers that hardly depend on text length.

    Shares are put on a log scale above a floor of 3%, and a text is taken to hold
    20 plain items more than it does, so that one capital in a two-word text or a
    rare symbol in a long one counts for little.
    """

    def share(part: float, whole: float) -> float:
        return float(np.log(0.03 + part / (whole + 20)))

    return [
        float(np.log(20 + counts.n_words)),
        float(np.log((counts.word_chars + 100) / (counts.n_words + 20))),
        share(counts.n_symbols, counts.n_words),
        share(counts.n_marks, counts.n_words),
        share(counts.n_upper, counts.n_upper + counts.n_lower),
        share(counts.n_digits, counts.word_chars),
        share(counts.n_stutters, counts.n_words),
    ]


FEATURES = ("log_words", "log_word_length", "symbols", "marks", "upper_case", "digits", "stutters")
