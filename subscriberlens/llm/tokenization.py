"""Token ids of whole texts, encoded word by word with a memory of known words.

A tokenizer that never merges across the start of a word gives the same ids for a
text as for its words one after the other, so each distinct word is encoded once
per task. Two ways to cut a text keep that exact:

* ``spaces_dropped``: the tokenizer removes white space; cut at every space.
* otherwise a space belongs to the word after it; cut at single spaces and single line
  breaks that stand between two other characters, and leave other white space uncut.
"""

from __future__ import annotations

import os
import re
import sys
from itertools import chain
from string import punctuation
from types import ModuleType
from unicodedata import is_normalized

import numpy as np

_SPACE_RUN = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")
_MAX_WORDS = 1_500_000


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to arrays of ids, as the tokenizer does with a whole text."""

    def __init__(self, vocabulary: str, spaces_dropped: bool) -> None:
        """``vocabulary`` is the content of a tokenizers JSON file, with byte-level tokens that keep a run of letters whole.

        ``spaces_dropped`` vocabularies are also taken to ignore the case of ASCII letters.
        """
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary)
        # Lower-case letters alone need no normalizing, and many such words are encoded at once, each on a line.
        self._lines = Tokenizer(self._tokenizer.model)
        self._lines.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split("\n", "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self._line_end = self._lines.encode("\n", add_special_tokens=False).ids[0]
        special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.id_type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._spaces_dropped = spaces_dropped
        self._unspaced = "" if spaces_dropped else " "
        self._known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The words of a text, without the spaces between them.

        Unless spaces are dropped, each stands for itself behind a space. One that begins
        with a line break has no space before it, and neither has the first, which is marked by one.
        """
        if self._spaces_dropped:
            return text.replace("\n", " ").split(" ")
        words = _SINGLE_SPACE.split(text) if _SPACE_RUN.search(text) else text.replace("\n", " \n").split(" ")
        words[0] = self._unspaced + words[0]
        return words

    def _spelled(self, word: str) -> str:
        """The part of a text that a word of ``words`` stands for."""
        if self._spaces_dropped or word[:1] == "\n":
            return word
        return word[1:] if word[:1] == " " else " " + word

    def _stem(self, word: str) -> str:
        """The word without ASCII punctuation at its end that follows a letter, which is never merged with it."""
        stem = word.rstrip(punctuation)
        if len(stem) < len(word) and not stem[-1:].lower().isalpha():  # a small İ ends with a mark
            stem = word
        return stem.lower() if self._spaces_dropped and stem.isascii() else stem

    def _learn(self, new: list[str]) -> None:
        known, stems = self._known, list(map(self._stem, new))
        ends_of_words = {word: self._unspaced + word[len(stem):] for word, stem in zip(new, stems, strict=True)
                         if len(stem) < len(word)}
        letters, others = [], []
        for stem in {*stems, *ends_of_words.values()}:
            if stem not in known:
                plain = stem.isalpha() and stem == stem.lower() and is_normalized("NFC", stem)
                (letters if plain else others).append(stem)
        width = self.id_type.itemsize
        for at in range(0, len(letters), 5_000):
            part = letters[at:at + 5_000]
            lines = [word + "\n" for word in map(self._spelled, part)]
            coded = self._lines.encode_batch_fast(["".join(lines[i:i + 100]) for i in range(0, len(lines), 100)],
                                                  add_special_tokens=False)
            found = np.fromiter(chain.from_iterable(x.ids for x in coded), self.id_type)
            ids, ends = found.tobytes(), (width * np.flatnonzero(found == self._line_end)).tolist()
            known.update(zip(part, map(ids.__getitem__, map(slice, [0, *(end + width for end in ends[:-1])], ends)), strict=True))
        for at in range(0, len(others), 5_000):
            part = others[at:at + 5_000]
            coded = self._tokenizer.encode_batch_fast(list(map(self._spelled, part)), add_special_tokens=False)
            known.update(zip(part, (np.array(x.ids, self.id_type).tobytes() for x in coded), strict=True))
        for word, stem in zip(new, stems, strict=True):
            if word not in known:
                known[word] = known[stem] + known[ends_of_words[word]] if word in ends_of_words else known[stem]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. One that holds a special token is encoded whole, since such a token can span words."""
        whole = {at: np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, self.id_type)
                 for at, text in enumerate(texts) if self._special.search(text)}
        cut = [[] if at in whole else self.words(text) for at, text in enumerate(texts)]
        if len(self._known) > _MAX_WORDS:
            self._known = {}
        self._learn([word for word in set().union(*cut) if word not in self._known])
        return [whole[at] if at in whole else np.frombuffer(b"".join(map(self._known.__getitem__, words)), self.id_type)
                for at, words in enumerate(cut)]


def task_encoder(vocabulary: str, spaces_dropped: bool) -> WordEncoder:
    """The encoder of this Python worker; tasks that run in it one after another share the words they learnt."""
    home = sys.modules.setdefault("_word_encoders", ModuleType("_word_encoders")).__dict__
    key = (hash(vocabulary), spaces_dropped)
    if key not in home:
        home[key] = WordEncoder(vocabulary, spaces_dropped)
    return home[key]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
