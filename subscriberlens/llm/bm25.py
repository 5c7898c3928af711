"""An inverted BM25 index of short items with a score bound for each block of items."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text in lower case, cut at white space and ASCII punctuation."""
    return text.decode("utf-8", "replace").lower().encode().translate(_WORDS).split()


class ItemIndex:
    """Items as shares of BM25 weight: an item's own words add up to 1, whatever its length."""

    def __init__(self, items: list[list[bytes]], block_items: int = 16, k1: float = 1.2, b: float = 0.75) -> None:
        present = Counter(word for words in items for word in set(words))
        mean = sum(map(len, items)) / max(len(items), 1)
        postings: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for item, words in enumerate(items):
            weight = {word: np.log1p((len(items) - present[word] + 0.5) / (present[word] + 0.5))
                      * n * (k1 + 1) / (n + k1 * (1 - b + b * len(words) / mean)) for word, n in Counter(words).items()}
            total = sum(weight.values())
            for word, value in weight.items():
                postings[word].append((item, value / total))
        self.block_items, self.blocks = block_items, -(-len(items) // block_items)
        self.terms, self._items, self._bounds = {}, [], []
        for term, (word, entries) in enumerate(postings.items()):
            item, share = np.array([x[0] for x in entries]), np.array([x[1] for x in entries])
            block, first = np.unique(item // block_items, return_index=True)
            self.terms[word] = term
            self._items.append((item, share))
            self._bounds.append((block, np.maximum.reduceat(share, first)))

    @classmethod
    def from_state(cls, state: dict) -> ItemIndex:
        """The index whose ``vars`` are ``state``, which holds nothing but plain values and arrays."""
        index = cls.__new__(cls)
        vars(index).update(state)
        return index

    def search(self, words: set[bytes], threshold: float, blocks: np.ndarray | None = None) -> tuple[np.ndarray, dict[int, float]]:
        """Blocks that can hold an item of at least ``threshold``, and the items that reach it with their scores.

        A block's bound adds up its best share for each word. Only the postings of
        blocks whose bound reaches the threshold are scored.
        """
        terms = [self.terms[word] for word in words if word in self.terms]
        if not terms:
            return np.zeros(self.blocks, bool), {}
        block, bound = (np.concatenate(x) for x in zip(*(self._bounds[t] for t in terms), strict=True))
        open_blocks = np.bincount(block, bound, self.blocks) >= threshold - 1e-9
        if blocks is not None:
            open_blocks &= blocks
        if not open_blocks.any():
            return open_blocks, {}
        item, share = (np.concatenate(x) for x in zip(*(self._items[t] for t in terms), strict=True))
        scored = open_blocks[item // self.block_items]
        score = np.bincount(item[scored], share[scored])
        return open_blocks, {int(i): float(score[i]) for i in np.flatnonzero(score >= threshold - 1e-9)}
