"""Encoding texts word by word, for tokenizers that never merge across words."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import regex

#: How the byte-level tokenizers split a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS = regex.compile(PATTERN)
#: The same for texts of ASCII characters only, where it takes less time.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
_TOUCHING = re.compile(r" (?<=\s )(?:\s|\Z)")


def split_words(text: str) -> list[str]:
    return (_ASCII_WORDS if text.isascii() else _WORDS).findall(text)


class _Kept(dict):
    """Values that ``make`` gives, by key. Of more than ``most`` keys, those not
    asked for lately are forgotten, so frequent keys stay."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        super().__init__()
        self.make, self.most, self.earlier = make, most, {}

    def __missing__(self, key: str) -> bytes:
        value = self.earlier.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.earlier = self.copy()
            self.clear()
        self[key] = value
        return value


class KnownWords:
    """Encodes texts by looking up what was encoded before.

    ``encode_word`` gives the ids of a word that is new. The split pattern always
    parts a text before a single space, so what stands between two spaces, mostly
    a word with its punctuation, is looked up as a whole. Up to twice ``most``
    words are kept, and as many of these parts.
    """

    def __init__(self, encode_word: Callable[[str], Iterable[int]], most: int = 250_000):
        self.word = _Kept(lambda word: array("i", encode_word(word)).tobytes(), most).__getitem__
        self.after_space = _Kept(lambda part: self._ids(" " + part), most).__getitem__

    def _ids(self, text: str) -> bytes:
        return b"".join(map(self.word, split_words(text)))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text as int32; none for null."""
        text = text or ""
        # Where a space touches other white space, a word may go on after it.
        first, *others = [text] if _TOUCHING.search(text) else text.split(" ")
        return np.frombuffer(b"".join([self._ids(first), *map(self.after_space, others)]), np.int32)
