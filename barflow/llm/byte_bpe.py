"""Byte-level BPE: texts to token ids and back, from a public vocabulary of ranked byte strings.

A minimal perfect hash finds pre-tokens that are tokens as a whole.  All others
are merged from single bytes: a heap holds the adjacent pairs by rank, and the
parts are linked so that a merge touches only its neighbours.
"""

from __future__ import annotations

import base64
import heapq
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkContext
from pyspark.sql import Column, functions as F

# Unicode white space, spelt out because engines disagree on \s.
_SPACE = r"\t-\r \x85\xa0  -     　"
PRE_TOKENS = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
              rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# A word with the white space before it: pre-tokens never reach from one into the next.
UNITS = rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"
CACHED_UNITS = 300_000
_known: dict[int, dict[str, bytes]] = {}


def _code(key: bytes) -> int:
    return zlib.crc32(key) ^ (zlib.adler32(key) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)


class PerfectHash:
    """Each of n known byte strings has its own slot below n; others are told apart by comparing the string there.

    Keys fall into small buckets.  From the largest bucket on, a shift is
    searched that puts all its keys on free slots; a bucket of one key names
    its slot directly.
    """

    def __init__(self, keys: list[bytes]):
        n = self.n = max(1, len(keys))
        self.buckets = n // 4 + 1
        self.shifts = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * n
        self.order = [0] * n  # position in ``keys`` of the key at each slot
        codes = np.array([_code(k) for k in keys], np.uint64)
        if len(np.unique(codes)) < len(keys):
            raise ValueError("two tokens have the same hash code or are equal")
        bucket = (codes % np.uint64(self.buckets)).astype(int)
        members = np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=self.buckets))[:-1])
        free = np.ones(n, bool)
        for b in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            own = members[b]
            if len(own) == 0:
                continue
            if len(own) == 1:
                slots = np.array([free.argmax()])
                self.shifts[b] = -int(slots[0]) - 1
            else:
                high, low = codes[own] >> np.uint64(32), codes[own] & np.uint64(0xFFFFFFFF) | np.uint64(1)
                start, tries = np.uint64(0), np.arange(1, 33, dtype=np.uint64)[:, None]
                while True:
                    slots = ((high + (tries + start) * low) % np.uint64(n)).astype(int)
                    fits = free[slots].all(1) & (np.diff(np.sort(slots, 1), axis=1) > 0).all(1)
                    if fits.any():
                        break
                    start += np.uint64(len(tries))
                    tries = np.arange(1, min(4096, 4 * len(tries)) + 1, dtype=np.uint64)[:, None]
                slots = slots[fits.argmax()]
                self.shifts[b] = int(fits.argmax() + 1 + start)
            free[slots] = False
            for k, slot in zip(own, slots):
                self.keys[slot], self.order[slot] = keys[k], int(k)

    def find(self, key: bytes) -> int:
        """Position of ``key`` among the keys, or -1."""
        code = _code(key)
        shift = self.shifts[code % self.buckets]
        slot = -shift - 1 if shift < 0 else ((code >> 32) + shift * (code & 0xFFFFFFFF | 1)) % self.n
        return self.order[slot] if self.keys[slot] == key else -1


class Vocabulary:
    """Tokens of a rank file: lines of a base64 byte string and its rank, which is its id."""

    def __init__(self, lines: str):
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in lines.splitlines() if line))
        self.ranks = [rank for rank, _ in pairs]
        self.tokens = dict(pairs)
        self.merges = {token: rank for rank, token in pairs}
        self.hash = PerfectHash([token for _, token in pairs])
        self.pre_tokens = regex.compile(PRE_TOKENS)
        self.units = re.compile(UNITS)
        self.name = zlib.crc32(lines.encode())

    @property
    def known(self) -> dict[str, bytes]:
        """Ids of words and pre-tokens seen by this process, kept apart from the object so that copies share them."""
        return _known.setdefault(self.name, {})

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token: the adjacent pair of lowest rank is merged first, the leftmost among equals."""
        rank_of, n = self.merges.get, len(piece)
        stop = list(range(1, n + 1))  # end of the part that starts here, 0 inside a part
        before = list(range(-1, n))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = stop[start]
            if not middle or middle >= n or stop[middle] != end:
                continue
            stop[start], stop[middle] = end, 0
            if end < n:
                before[end] = start
                if (rank := rank_of(piece[start : stop[end]])) is not None:
                    heapq.heappush(heap, (rank, start, stop[end]))
            if start and (rank := rank_of(piece[before[start] : end])) is not None:
                heapq.heappush(heap, (rank, before[start], end))
        return [rank_of(piece[i:e]) for i, e in enumerate(stop) if e]

    def pre_token(self, text: str) -> bytes:
        """Ids of one pre-token: its own if it is a token, else those of its merged bytes."""
        known = self.known
        ids = known.get(text)
        if ids is None:
            piece = text.encode()
            whole = self.hash.find(piece)
            ids = known[text] = np.array([self.ranks[whole]] if whole >= 0 else self.merge(piece), "<i4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids; the ids of words and pre-tokens are remembered."""
        known, parts = self.known, []
        if len(known) > CACHED_UNITS:
            known.clear()
        for unit in self.units.findall(text):
            ids = known.get(unit)
            if ids is None:
                ids = known[unit] = b"".join([self.pre_token(x) for x in self.pre_tokens.findall(unit)])
            parts.append(ids)
        return b"".join(parts)


_built = lru_cache(maxsize=1)(Vocabulary)


def _shared(rank_file: str):
    """The vocabulary, built once and sent to every worker."""
    with open(rank_file, encoding="ascii") as file:
        return SparkContext.getOrCreate().broadcast(_built(file.read()))


def encoded(text: str | Column, rank_file: str) -> Column:
    """Array column of the token ids of a whole text; a null or empty text has none."""
    shared = _shared(rank_file)

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        vocabulary = shared.value
        ids = [vocabulary.encode(text.as_py() or "") for text in column]
        offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4")))

    # Not deterministic in Spark's terms, so that several uses of the ids do not encode again.
    return encode.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def decoded(ids: str | Column, rank_file: str) -> Column:
    """Binary column of the bytes that token ids stand for; null ids give no bytes."""
    shared = _shared(rank_file)

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        tokens = shared.value.tokens
        column = pc.fill_null(column, [])
        ids, offsets = column.values.to_numpy(), column.offsets.to_pylist()
        return pa.array((b"".join([tokens[k] for k in ids[a:b].tolist()]) for a, b in zip(offsets, offsets[1:])), pa.binary())

    return decode(F.col(ids) if isinstance(ids, str) else ids)
