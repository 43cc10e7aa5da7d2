"""Packing tokenised documents into sequences of a fixed length with little padding.

A document is cut into full windows and one rest.  How the rests combine is
decided on their length histogram alone: short combinations that fill a window
exactly are enumerated, non-negative least squares says how often to use each,
and what rounding leaves over is packed greedily.  Spark then ranks the pieces
of each length and gives every piece its place.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from barflow.llm import texts, word_ids
from barflow.llm.texts import restartable

# Kinds of neighbouring bytes between which the tokenizer always cuts.  It takes digits one by one and keeps
# letters and signs apart, but an apostrophe may belong to the letters after it.
_CUTS = np.zeros((7, 7), bool)
_CUTS[word_ids.DIGIT, :] = _CUTS[:, word_ids.DIGIT] = True
_CUTS[word_ids.LETTER, [word_ids.QUOTE, word_ids.SIGN]] = _CUTS[word_ids.SIGN, word_ids.LETTER] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts in small letters, and start, end and row of parts that the tokenizer treats by themselves.

    Only parts in plain ASCII are lowered here, as accents may compose differently.
    """
    starts, ends, _ = texts.words(data, offsets)
    kind = word_ids.KIND[data]
    inside = np.flatnonzero(_CUTS[kind[:-1], kind[1:]]) + 1
    edge = np.zeros(len(data) + 1, bool)
    edge[inside] = edge[starts] = True
    edge[:-1] &= kind > word_ids.BLANK
    last = np.zeros(len(data) + 1, bool)
    last[inside] = last[ends] = True
    last[1:] &= kind > word_ids.BLANK
    starts, ends = np.flatnonzero(edge), np.flatnonzero(last)
    wide = np.concatenate([[0], np.cumsum(kind == word_ids.WIDE)])
    lowered = texts.LOWER[data]
    kept = np.flatnonzero(wide[ends] > wide[starts])
    kept = word_ids.picked(starts[kept], (ends - starts)[kept])
    lowered[kept] = data[kept]
    return lowered, starts, ends, np.searchsorted(offsets, starts, "right") - 1


class Tokenizer:
    """A tokenizer to broadcast.  A worker builds it at its first text and frees it, and all remembered words, with the broadcast."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def words(self) -> word_ids.WordIds:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tokenizers

        return word_ids.WordIds(word_ids.encoder(tokenizers.Tokenizer.from_str(self.definition)))


def _token_bytes(words: word_ids.WordIds, column: pa.Array, end_id: int):
    """Little-endian 32-bit ids of each text, then ``end_id``."""
    for start, stop in texts.slices(column):
        data, starts, ends, row = _words(*texts.utf8(column[start:stop]))
        ids, size = words.of(data, starts, ends)
        number = np.bincount(row, size, stop - start).astype(np.int64) + 1
        until = np.cumsum(number)
        whole = np.full(until[-1], end_id, "<u4")
        whole[np.delete(np.arange(len(whole)), until - 1)] = ids
        whole = memoryview(whole).cast("B")
        for last, count in zip(until.tolist(), number.tolist()):
            yield whole[4 * (last - count) : 4 * last]


def pieces(tokenizer: str, text: str | Column, window: int, end_id: int) -> Column:
    """Array column of a document's pieces: (start, length, ids_crc32, doc_tokens); a null text is only its end."""
    shared = _context().broadcast(Tokenizer(tokenizer))

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>")
    def cut(column: pa.Array) -> pa.Array:
        offsets, rows = [0], []
        for ids in _token_bytes(shared.value.words, column, end_id):
            total = len(ids) // 4
            for start in range(0, total, window):
                part = ids[4 * start : 4 * (start + window)]
                rows.append((start, len(part) // 4, zlib.crc32(part), total))
            offsets.append(len(rows))
        table = np.array(rows, np.int64).reshape(-1, 4)
        fields = [pa.array(table[:, k]) for k in range(4)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "ids_crc32", "doc_tokens"]))

    return cut(F.col(text) if isinstance(text, str) else text)


def _context():
    from pyspark import SparkContext

    return SparkContext.getOrCreate()


def combinations(counts: np.ndarray, window: int) -> np.ndarray:
    """Sets of two to four lengths that occur and fill ``window`` exactly, one a row, padded with 0.

    The two inner members of longer combinations come from the commonest lengths.
    """
    there = np.flatnonzero(counts[:window])
    common = there[np.argsort(-counts[there], kind="stable")]
    found = [np.stack([there, window - there, 0 * there, 0 * there], 1)]
    a, b = (x.ravel() for x in np.meshgrid(there, common[:64], indexing="ij"))
    found.append(np.stack([a, b, window - a - b, 0 * a], 1))
    a, b, c = (x.ravel() for x in np.meshgrid(there, common[:12], common[:12], indexing="ij"))
    found.append(np.stack([a, b, c, window - a - b - c], 1))
    rows = np.concatenate(found)
    rows = rows[(rows >= 0).all(1)]
    rows = rows[((rows == 0) | (counts[rows] > 0)).all(1) & (rows[:, 2:].sum(1) + rows[:, 0] + rows[:, 1] == window)]
    return np.unique(-np.sort(-rows, 1), axis=0)


def repeats(rows: np.ndarray, counts: np.ndarray, turns: int = 200) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the length counts.

    Multiplicative updates keep every number positive and need only sums over
    the few members of each combination.
    """
    weight = counts.astype(float).copy()
    weight[0] = 0
    used = (rows > 0).astype(float)
    times = np.full(len(rows), 1.0)
    aim = (weight[rows] * used).sum(1)
    for _ in range(turns if len(rows) else 0):
        made = np.bincount(rows.ravel(), (times[:, None] * used).ravel(), len(counts))
        times *= aim / np.maximum((made[rows] * used).sum(1), 1e-12)
    return times


def plan(counts: np.ndarray, window: int) -> np.ndarray:
    """Places for all pieces: rows (length, first rank, first sequence, offset, number).

    ``counts[n]`` is the number of pieces of length n.  The pieces of a length
    are ranked from 0; each row places a run of ranks at one offset of
    consecutive sequences.  Its size depends on the window, not on the corpus.
    """
    left = counts.astype(np.int64).copy()
    rank = np.zeros(window + 1, np.int64)
    rows, sequence = [], 0

    def use(lengths: list[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length in lengths:
            rows.append((length, rank[length], sequence, offset, times))
            rank[length] += times
            left[length] -= times
            offset += length
        sequence += times

    def possible(lengths: list[int]) -> int:
        return min(int(left[n]) // lengths.count(n) for n in set(lengths))

    if left[window]:
        use([window], int(left[window]))
    options = combinations(left, window)
    times = repeats(options, left)
    order = np.argsort(-times, kind="stable")
    for whole in (True, False):  # the rounded solution, then exact fits among what it leaves
        for k in order:
            lengths = [int(n) for n in options[k] if n]
            number = min(possible(lengths), int(times[k]) if whole else 1 << 62)
            if number > 0:
                use(lengths, number)
            elif whole and times[k] < 1:
                break
    live = [int(n) for n in np.flatnonzero(left)]
    while live:
        lengths, space, spent = [], window, {}
        while (k := bisect_right(live, space)) > 0:
            while k > 0 and spent.get(live[k - 1], 0) >= left[live[k - 1]]:
                k -= 1
            if k == 0:
                break
            length = live[k - 1]
            lengths.append(length)
            spent[length] = spent.get(length, 0) + 1
            space -= length
        use(lengths, possible(lengths))
        live = [n for n in live if left[n]] if any(not left[n] for n in spent) else live
    return np.array(rows, np.int64).reshape(-1, 5)


def packed(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", window: int = 4096,
           end_id: int = 2, group: int = 200_000) -> DataFrame:
    """One row per piece: (key, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    Every id of every document lies in exactly one piece; a document without
    text is its end token alone.  Sequences hold their pieces without gaps and
    are at most ``window`` long.  The driver sees only the length histogram.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = restartable(docs.select(F.col(key).alias("key"), F.explode(pieces(tokenizer, text, window, end_id)).alias("p")).select("key", "p.*"))
    counts = np.zeros(window + 1, np.int64)
    for length, number in rows.groupBy("length").count().collect():
        counts[length] = number
    places = plan(counts, window)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    shared = _context().broadcast(places)

    # Ranks within a length: a common length is ranked in shares, and each share starts where the last one ends.
    shares = max(1, int(counts.sum()) // group)
    share = F.pmod(F.xxhash64("key", "start"), F.lit(shares))
    rows = rows.withColumn("share", share)
    before = F.coalesce(F.sum("count").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = rows.groupBy("length", "share").count().select("length", "share", before.alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("key", "start", "ids_crc32")) - 1
    ranked = rows.withColumn("within", within).join(firsts, ["length", "share"]).withColumn("rank", F.col("first") + F.col("within"))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        table = shared.value
        length, rank = (x.to_numpy(zero_copy_only=False) for x in (length, rank))
        row = table[np.searchsorted((table[:, 0] << 45) + table[:, 1], (length << 45) + rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])], ["sequence_id", "offset"])

    return ranked.withColumn("place", place("length", "rank")).select(
        F.col("key").alias(key), "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")
