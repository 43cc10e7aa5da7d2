"""Token ids of texts from their distinct words: a worker tokenises each word once and looks up all others together."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

from barflow.llm import texts

# Words that a worker remembers before it starts afresh, their ids for each, and the longest word that it remembers.
MOST_WORDS = 1_000_000
IDS_PER_WORD = 8
LONGEST = 64

# Kinds of bytes: space, other white space, letter, digit, apostrophe, other sign, part of a character beyond ASCII.
SPACE, BLANK, LETTER, DIGIT, QUOTE, SIGN, WIDE = range(7)
KIND = np.full(256, SIGN, np.int8)
KIND[128:] = WIDE
KIND[0x09:0x0E] = BLANK
KIND[0x20] = SPACE
KIND[0x27] = QUOTE
KIND[0x30:0x3A] = DIGIT
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER

_PLAIN = re.compile("[A-Za-z]+| ?[A-Za-z]+")


def picked(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions of the runs ``start[k], start[k] + 1, ...`` of ``size[k]`` entries, one run after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


def after_wide(data: np.ndarray) -> np.ndarray:
    """Whether the byte before each place ends a character beyond ASCII that is surely no white space."""
    before = lambda k: np.concatenate([np.zeros(k, np.uint8), data[:-k]]) if len(data) >= k else np.zeros(len(data), np.uint8)
    third = before(3)
    return (before(1) >= 128) & (before(2) != 0xC2) & ((third < 0xE1) | (third > 0xE3))


class WordIds:
    """Remembers the ids that ``encode`` gives to words; ``encode`` takes a list of words and returns a list of ids for each."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = MOST_WORDS):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.names, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one word after the other, and how many each word has."""
        names = texts.hashes(data, starts, ends)
        long = np.flatnonzero(ends - starts > LONGEST)  # they stand for themselves
        names[long] = texts.mix(long.astype(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        names, first, word = np.unique(names, return_index=True, return_inverse=True)
        ids, start, size = self._look_up(data, starts[first], ends[first], names)
        return ids[picked(start[word], size[word])], size[word]

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, ...]:
        """A table of ids, and each word's first place in it and number there; ``names`` are sorted and distinct."""
        if len(self.names) > self.most or len(self.ids) > self.most * IDS_PER_WORD:
            self._forget()
        at = np.searchsorted(self.names, names)
        known = np.flatnonzero(at < len(self.names))
        known = known[self.names[at[known]] == names[known]]
        start, size = np.zeros(len(names), np.int64), np.full(len(names), -1)
        start[known], size[known] = self.start[at[known]], self.size[at[known]]
        new = np.flatnonzero(size < 0)
        if not len(new):
            return self.ids, start, size
        whole = data.tobytes()
        new = new[np.argsort(ends[new] - starts[new] > LONGEST, kind="stable")]  # words to remember come first
        lists = self.encode([whole[a:b].decode(errors="replace") for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        size[new] = np.fromiter(map(len, lists), np.int64, len(lists))
        start[new] = len(self.ids) + np.cumsum(size[new]) - size[new]
        ids = np.concatenate([self.ids, np.fromiter((i for own in lists for i in own), np.int32, int(size[new].sum()))])
        short = np.sort(new[(ends - starts)[new] <= LONGEST])
        self.ids = ids[: len(self.ids) + int(size[short].sum())]
        self.names, self.start, self.size = (np.insert(old, at[short], more[short]) for old, more in (
            (self.names, names), (self.start, start), (self.size, size)))
        return ids, start, size


def encoder(tokenizer, spaced: str = "") -> Callable[[list[str]], list[list[int]]]:
    """Encode words with a ``tokenizers.Tokenizer``, special tokens as plain text.

    A word of ASCII letters is one unit to every byte-level tokenizer, so it
    goes to the model itself; ``spaced`` is what the model calls a leading space.
    """
    tokenizer.encode_special_tokens = True
    model = tokenizer.model

    def encode(words: list[str]) -> list[list[int]]:
        plain = [bool(_PLAIN.fullmatch(word)) for word in words]
        rest = iter(tokenizer.encode_batch_fast([w for w, easy in zip(words, plain) if not easy], add_special_tokens=False))
        return [[t.id for t in model.tokenize(word.replace(" ", spaced))] if easy else next(rest).ids for word, easy in zip(words, plain)]

    return encode
