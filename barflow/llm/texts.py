"""Shared text handling: byte views of Arrow strings and hashed words.

Everything works on whole texts.  Work is cut into slices of rows so that the
scratch arrays of one slice stay small whatever a batch holds; a single text
longer than a slice is handled alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, functions as F

from barflow.session import ensure_checkpoint_dir

SLICE_BYTES = 1 << 19

# Bytes that end a word: space and the controls from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def remainder(key: str | Column, parts: int) -> Column:
    """CRC-32 of a key's decimal text modulo ``parts``: a split that any engine can repeat."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % parts


def restartable(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` in the cluster's shared folder, so that lost executors cost no earlier work."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def sieve(rows: DataFrame, name: str, bits: int = 26) -> Callable[[Column], Column]:
    """A test for hashes that lets all in column ``name`` pass, and few others while these are fewer than ``2 ** bits``.

    It keeps rows out of a shuffle that the join behind it would drop; its size does not depend on the input.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << bits, bool)
        for batch in batches:
            seen[batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - bits)] = True
        words = np.packbits(seen).view(np.int64)
        at = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(words[at])], ["at", "bits"])

    found = rows.select(name).mapInArrow(collect, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(1 << bits - 6, np.int64)
    words[found["at"].to_numpy()] = found["bits"].to_numpy()
    shared = SparkContext.getOrCreate().broadcast(words)

    @F.arrow_udf("boolean")
    def passes(column: pa.Array) -> pa.Array:
        at = column.to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - bits)
        return pa.array(shared.value.view(np.uint8)[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1 == 1)

    return passes


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one byte array and the row offsets into it; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``size`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, stop
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes that are not ``between`` words; words never span two rows."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = inside[1:-1][heads]
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[tails] = inside[1:-1][tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from running polynomial sums; ranges are in order and do not overlap.

    A hash does not depend on where its range stands, so a long text is summed piece by piece.
    """
    result, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + 2 * SLICE_BYTES, "right")))
        first = starts[at]
        result[at:stop] = _hashes(data[first : ends[stop - 1]], starts[at:stop] - first, ends[at:stop] - first)
        at = stop
    return result


def running(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Polynomial sums up to each place, and the factors that make the sum of a range independent of where it starts."""
    global _powers, _inverses
    if len(_powers) <= len(data):
        size = len(data) + 1
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, _BASE)]))
        _inverses = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, _INVERSE)]))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[: len(data)], out=sums[1:])
    return sums, _inverses


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums, inverses = running(data)
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``size`` words of each row, sorted, and the offsets of the rows.

    Words are lower-cased in A-Z.  A row with fewer words has its whole word
    sequence as its only shingle; a row without words has none.
    """
    data = LOWER[data]
    starts, ends, row = words(data, offsets)
    word = hashes(data, starts, ends)
    rows = len(offsets) - 1
    count = np.bincount(row, minlength=rows)
    take = np.minimum(count, size)
    total = np.zeros(len(word), np.uint64)
    last = np.cumsum(count)[row]
    for k in range(size):
        there = np.flatnonzero(np.arange(len(word)) + k < last)
        total[there] = mix(total[there] * np.uint64(3) + word[there + k])
    keep = np.arange(len(word)) + take[row] <= last
    total, row = total[keep], row[keep]
    ends = np.cumsum(np.bincount(row, minlength=rows)).tolist()
    for start, end in zip([0, *ends], ends):
        total[start:end].sort()
    if len(total):
        new = np.ones(len(total), bool)
        new[1:] = (total[1:] != total[:-1]) | (row[1:] != row[:-1])
        total, row = total[new], row[new]
    return total, np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))])
