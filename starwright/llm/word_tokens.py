"""Token ids of whole texts, with a memory of the words already encoded."""

from __future__ import annotations

import re
from array import array

import numpy as np
from tokenizers import Tokenizer

_MEMORY = 1 << 20
_MARKS = tuple(".,;:!?")


class WordTokenizer:
    """A `tokenizers` file applied to whole texts.

    A special token's string within a text becomes that token, as in `tokenizers` itself,
    unless `special_tokens` is false: then it is ordinary text.

    If the tokenizer drops the spaces between words, each distinct space-separated
    chunk is encoded once and remembered, which gives the same ids several times
    faster; a full memory is emptied.  Other tokenizers encode whole texts.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        self.path = path
        self._encoder = Tokenizer.from_file(path)
        self._encoder.encode_special_tokens = not special_tokens
        added = [re.escape(t.content) for t in self._encoder.get_added_tokens_decoder().values()
                 if special_tokens or not t.special]
        self._added = re.compile("|".join(added), re.IGNORECASE) if added else None
        self.small = self._encoder.get_vocab_size() <= 1 << 16
        self._by_word = self._plain("ab, Cd") == [
            t.id for word in ("ab", ",", "cd") for t in self._encoder.model.tokenize(word)]
        self._ids: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _plain(self, text: str) -> list[int]:
        return self._encoder.encode(text, add_special_tokens=False).ids

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            ids = self._words[word] = array("I", [t.id for t in self._encoder.model.tokenize(word)]).tobytes()
        return ids

    def _learn(self, chunk: str) -> bytes:
        """Encode and remember a chunk; plain letters, with or without a mark behind, need no splitting."""
        word, mark = (chunk[:-1], chunk[-1]) if chunk[-1:] in _MARKS else (chunk, "")
        if word.isascii() and word.isalpha():
            lower = word.lower()
            ids = self._ids.get(lower)
            if ids is None:  # a lower-case word is a chunk itself, so one memory serves both
                ids = self._ids[lower] = array("I", [t.id for t in self._encoder.model.tokenize(lower)]).tobytes()
            ids += self._word(mark) if mark else b""
        else:
            ids = b"".join([self._word(w) for w, _ in self._encoder.pre_tokenizer.pre_tokenize_str(
                self._encoder.normalizer.normalize_str(chunk))])
        self._ids[chunk] = ids
        return ids

    def forget(self) -> None:
        """Give back the memory of encoded words."""
        self._ids.clear()
        self._words.clear()

    def encode(self, text: str) -> bytes:
        """The ids of the text, as little-endian unsigned 32-bit integers."""
        if not self._by_word or self._added and self._added.search(text):
            return np.array(self._plain(text), "<u4").tobytes()
        if len(self._ids) + len(self._words) > _MEMORY:
            self.forget()
        known, learn = self._ids.get, self._learn
        return b"".join([i if (i := known(c)) is not None else learn(c)
                         for c in text.replace("\n", " ").split(" ")])


_loaded: dict[tuple[str, bool], WordTokenizer] = {}


def word_tokenizer(path: str, special_tokens: bool = True) -> WordTokenizer:
    """The tokenizer of a file, kept by the Python worker for its later tasks."""
    key = (path, special_tokens)
    if key not in _loaded:
        _loaded[key] = WordTokenizer(path, special_tokens)
    return _loaded[key]


def forget_words() -> None:
    """Give back the memory that this Python worker's tokenizers hold for encoded words."""
    for tokenizer in _loaded.values():
        tokenizer.forget()
