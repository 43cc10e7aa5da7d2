"""Long passages that occur more than once in a corpus, found with longest-previous-factor arrays and removed.

A corpus has no single suffix array.  Instead every string of ``length`` bytes
picks an anchor, the short string inside it with the smallest hash.  Copies
pick the same anchor, so strings only have to be compared with those of their
own anchor.  Neighbouring strings mostly share an anchor; what they cover
together is a context, and equal contexts are counted, not compared.  The
different contexts of an anchor come together in one suffix array.  There the
previous and the next smaller text position in suffix order give the longest
match that starts earlier, and the larger positions the longest that starts later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from barflow.llm import texts
from barflow.llm.word_ids import picked

# Bytes of contexts in one suffix array; an anchor with more has its strings counted one by one.
ARRAY_BYTES = 2 << 20
PIECE_BYTES = 1 << 20

_SPANS = "array<struct<start:bigint,end:bigint>>"


def _anchored(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of places whose strings of ``length`` bytes share an anchor: (row, start, places, anchor, context).

    The last two are hashes of the anchor and of all bytes that the run covers.
    """
    size = length // 3
    wide = length - size + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    sums, inverses = texts.running(data)
    grams = texts.mix((sums[size:] - sums[:-size]) * inverses[: len(data) - size + 1])
    # The smallest hash among the next ``wide``, the leftmost of equal ones: minima from both ends of blocks.
    cell = np.full(-(-len(grams) // wide) * wide + wide, ~np.uint64(0))
    cell[: len(grams)] = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    ahead = np.minimum.accumulate(cell.reshape(-1, wide), axis=1).ravel()
    behind = np.minimum.accumulate(cell.reshape(-1, wide)[:, ::-1], axis=1)[:, ::-1].ravel()
    number = len(data) - length + 1
    anchor = (np.minimum(behind[:number], ahead[wide - 1 : wide - 1 + number]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(number + 1, np.int64)
    whole = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][whole], 1)
    np.add.at(inside, offsets[1:][whole] - length + 1, -1)
    place = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(place):
        return (np.zeros(0, np.int64),) * 5
    anchor = anchor[place]
    head = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1] + 1)]))
    places = np.diff(np.append(head, len(place)))
    start, anchor = place[head], anchor[head]
    context = texts.mix((sums[start + places - 1 + length] - sums[start]) * inverses[start] + texts.mix((anchor - start).astype(np.uint64) * np.uint64(4096) + places.astype(np.uint64)))
    row = np.searchsorted(offsets, start, "right") - 1
    return row, start - offsets[row], places, grams[anchor].view(np.int64), context.view(np.int64)


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, place of the first byte in its text, bytes, offsets): slices of texts, and long texts in pieces that overlap."""
    for start, stop in texts.slices(column):
        data, offsets = texts.utf8(column[start:stop])
        if stop - start > 1 or len(data) <= PIECE_BYTES:
            yield start, 0, data, offsets
            continue
        for at in range(0, len(data) - length + 1, PIECE_BYTES):
            part = data[at : at + PIECE_BYTES + length - 1]
            yield start, at, part, np.array([0, len(part)])


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges without overlap that cover the same places, in order."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    head = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]])) if len(start) else np.zeros(0, np.int64)
    return start[head], end[np.append(head[1:], len(end)) - 1] if len(start) else end


def runs(text: str | Column, length: int) -> Column:
    """Struct (anchors, contexts, places, again) of a text: its different runs, and the ranges of those that it has before.

    A place is the run's start, how many strings it has (16 bits), and whether the text has it again (1 bit).
    """
    @F.arrow_udf(f"struct<anchors:array<bigint>,contexts:array<bigint>,places:array<bigint>,again:{_SPANS}>")
    def find(column: pa.Array) -> pa.Array:
        parts = [(row + first, start + at, *more) for first, at, data, offsets in _pieces(column, length)
                 for row, start, *more in [_anchored(data, offsets, length)]]
        row, start, places, anchor, context = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 5
        order = np.lexsort((start, context, anchor, row))
        row, start, places, anchor, context = (x[order] for x in (row, start, places, anchor, context))
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1])
        head, more = new[:-1], ~new[:-1]
        twice = head & ~new[1:]
        offsets = lambda rows: pa.array(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(column)))]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets(row[head]), pa.array(x[head])) for x in (anchor, context, (start << 17) | (places << 1) | twice)]
        shift = row[more] << 40  # texts stay apart
        begin, end = merged(shift + start[more], shift + start[more] + places[more] - 1 + length)
        own, mask = begin >> 40, (1 << 40) - 1
        spans = pa.StructArray.from_arrays([pa.array(begin & mask), pa.array(end & mask)], ["start", "end"])
        return pa.StructArray.from_arrays([*lists, pa.ListArray.from_arrays(offsets(own), spans)], ["anchors", "contexts", "places", "again"])

    return find(F.col(text) if isinstance(text, str) else text)


def suffix_order(data: np.ndarray, places: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``places`` ordered by the ``depth`` bytes that follow them, then by themselves; and the bytes each shares with the one before.

    Ranks of 8 bytes are doubled until they reach the depth, and compared again for the common bytes.
    """
    data = np.concatenate([data, np.zeros(2 * depth + 16, np.uint8)])
    word = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        word = (word << np.uint64(8)) | data[k : len(data) - 7 + k]
    ranks, reach = [np.unique(word, return_inverse=True)[1].astype(np.int32)], 8
    while 2 * reach <= depth:
        last = ranks[-1]
        pair = (last[:-reach].astype(np.int64) << 32) | last[reach:]
        ranks.append(np.unique(pair, return_inverse=True)[1].astype(np.int32))
        reach *= 2
    order = places[np.lexsort((places, ranks[-1][places + depth - reach], ranks[-1][places]))]
    common = np.zeros(len(order), np.int64)
    left, right = order[:-1], order[1:]
    for rank in reversed(ranks):
        same = rank[left + common[1:]] == rank[right + common[1:]]
        common[1:][same] += reach
        reach //= 2
    for _ in range(7):
        common[1:] += data[left + common[1:]] == data[right + common[1:]]
    return order, np.minimum(common, depth)


def longest_previous(order: np.ndarray, common: np.ndarray) -> np.ndarray:
    """For each suffix in ``order``, the most bytes that it shares with one at a smaller place.

    That is the previous or the next smaller place in suffix order.  Pointers
    to it jump over larger places; what is shared never grows on the way, so a
    pointer stops where nothing is left.
    """
    best = np.zeros(len(order), np.int64)
    for turn in (slice(None), slice(None, None, -1)):
        place = order[turn]
        shared = common.copy() if turn.step is None else np.concatenate([[0], common[:0:-1]])
        smaller = np.arange(len(place)) - 1
        open_ = np.flatnonzero(shared > 0)
        while len(open_ := open_[(shared[open_] > 0) & (place[smaller[open_]] > place[open_])]):
            by = smaller[open_]
            shared[open_], smaller[open_] = np.minimum(shared[open_], shared[by]), smaller[by]
        best = np.maximum(best, shared[turn])
    return best


def _repeated(data: np.ndarray, offsets: np.ndarray, length: int, keep_first: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges (context, start, end) of strings that other contexts have as well; with ``keep_first``, that earlier ones have."""
    size = np.diff(offsets) - length + 1
    places = picked(offsets[:-1], size)
    order, common = suffix_order(data, places, length)
    match = longest_previous(order, common)
    if not keep_first:
        match = np.maximum(match, longest_previous(-order, common))
    start = np.sort(order[match >= length])
    row = np.searchsorted(offsets, start, "right") - 1
    head = np.flatnonzero(np.concatenate([[True], (start[1:] != start[:-1] + 1) | (row[1:] != row[:-1])])) if len(start) else np.zeros(0, np.int64)
    last = np.append(head[1:], len(start)) - 1 if len(start) else head
    return row[head], start[head] - offsets[row[head]], start[last] - offsets[row[head]] + length


def _marked(contexts: DataFrame, docs: DataFrame, length: int, keep_first: bool, array_bytes: int) -> DataFrame:
    """Rows (anchor, context, spans): what other contexts of the anchor have as well, counted from the context's start."""
    size = F.shiftright("first.places", 1).bitwiseAND(0xFFFF) - 1 + length
    crowds = texts.restartable(contexts.groupBy("anchor").agg(F.count("*").alias("number"), F.sum(size).alias("bytes")).where("number > 1"))
    wanted = contexts.join(crowds, "anchor").select(F.col("first.key").alias("k"), F.col("first.text_name").alias("t"),
                                                    F.struct("anchor", "context", "first.places", size.alias("size"), "bytes").alias("w"))
    wanted = texts.restartable(wanted.groupBy("k", "t").agg(F.collect_list("w").alias("w")))
    near = texts.sieve(wanted, "t")
    cut = F.transform("w", lambda w: F.struct(w.anchor, w.context, w.places, w.bytes, F.substring(
        F.col("text").cast("binary"), (F.shiftright(w.places, 17) + 1).cast("int"), w.size.cast("int")).alias("part")))
    parts = (docs.where(near("text_name")).join(wanted, F.col("key").eqNullSafe(F.col("k")) & (F.col("text_name") == F.col("t")))
             .select("key", "text_name", F.explode(cut).alias("w")).select("key", "text_name", "w.anchor", "w.context", "w.places", "w.bytes", "w.part"))
    parts = texts.restartable(parts)

    def search(table: pa.Table) -> pa.Table:
        order = [("anchor", "ascending"), ("key", "ascending"), ("text_name", "ascending"), ("places", "ascending")]
        table = table.take(pa.compute.sort_indices(table, sort_keys=order, null_placement="at_start")).combine_chunks()
        names = np.stack([table[k].to_numpy() for k in ("anchor", "context")])
        new = np.append(True, (names[:, 1:] != names[:, :-1]).any(0)) if len(table) else np.zeros(0, bool)  # equal rows give equal contexts
        table = table.filter(pa.array(new))
        data, offsets = texts.utf8(table["part"].combine_chunks())
        row, start, end = _repeated(data, offsets, length, keep_first)
        spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
        first = pa.array(np.searchsorted(row, np.arange(len(table) + 1)).astype(np.int32))
        return pa.table({"anchor": table["anchor"], "context": table["context"], "spans": pa.ListArray.from_arrays(first, spans)})

    total = crowds.where(F.col("bytes") <= array_bytes).agg(F.sum("bytes")).first()[0] or 0
    group = F.pmod(F.xxhash64("anchor"), F.lit(1 + total // array_bytes))
    compared = parts.where(F.col("bytes") <= array_bytes).drop("bytes").groupBy(group.alias("group")).applyInArrow(
        lambda _, table: search(table), f"anchor bigint, context bigint, spans {_SPANS}")

    @F.arrow_udf("array<bigint>")
    def strings(column: pa.Array) -> pa.Array:
        data, offsets = texts.utf8(column)
        sums, inverses = texts.running(data)
        size = np.diff(offsets) - length + 1
        start = picked(offsets[:-1], size)
        names = texts.mix((sums[start + length] - sums[start]) * inverses[start]).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)), pa.array(names))

    each = parts.where(F.col("bytes") > array_bytes).select("anchor", "context", F.struct("key", "text_name", "places").alias("of"), F.posexplode(strings("part")).alias("at", "name"))
    each = texts.restartable(each.select("anchor", "context", "name", "at", F.struct("of.key", "of.text_name", (F.shiftright("of.places", 17) + F.col("at")).alias("place")).alias("own")))
    twice = each.groupBy("name").agg(F.count("*").alias("n"), F.min("own").alias("earliest")).where("n > 1")
    later = F.lit(True) if not keep_first else F.col("own") > F.col("earliest")
    counted = each.join(twice, "name").where(later).groupBy("anchor", "context").agg(F.collect_set(F.struct(F.col("at").cast("bigint").alias("start"), (F.col("at") + length).cast("bigint").alias("end"))).alias("spans"))
    return compared.where(F.size("spans") > 0).unionByName(counted)


def _spans(docs: DataFrame, length: int, keep_first: bool, array_bytes: int) -> DataFrame:
    """Rows (k, t, spans): key and hash of a text and what to remove from it; ranges may overlap."""
    found = texts.restartable(docs.select("key", "text_name", runs("text", length).alias("r")).select("key", "text_name", "r.*"))
    every = found.select("key", "text_name", F.inline(F.arrays_zip("anchors", "contexts", "places"))).select(
        "key", "text_name", F.col("anchors").alias("anchor"), F.col("contexts").alias("context"), "places")
    number = F.sum(1 + F.col("places").bitwiseAND(1)).alias("n")
    hits = texts.restartable(every.join(every.groupBy("anchor").agg(number).where("n > 1").select("anchor"), "anchor"))
    contexts = texts.restartable(hits.groupBy("anchor", "context").agg(number, F.min(F.struct("key", "text_name", "places")).alias("first")))
    marked = contexts.join(_marked(contexts, docs, length, keep_first, array_bytes), ["anchor", "context"], "left").where("n > 1 or spans is not null")
    start, places = F.shiftright("places", 17), F.shiftright("places", 1).bitwiseAND(0xFFFF)
    copy = F.struct("key", "text_name", "places") != F.col("first") if keep_first else F.col("n") > 1
    whole = F.array(F.struct(start.alias("start"), (start + places - 1 + length).alias("end")))
    shifted = F.transform("spans", lambda s: F.struct((s.start + start).alias("start"), (s.end + start).alias("end")))
    removed = hits.join(marked, ["anchor", "context"]).select("key", "text_name", F.inline(F.when(copy, whole).otherwise(shifted)))
    removed = removed.unionByName(found.select("key", "text_name", F.inline("again")))
    return removed.groupBy(F.col("key").alias("k"), F.col("text_name").alias("t")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, keep_first: bool = True,
                    array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """Rows (key, n_bytes, kept, removed): each text as UTF-8 bytes without the passages that the corpus has elsewhere.

    A byte goes if a string of ``length`` bytes covers it that also starts at
    another place, in the same text or in any other.  With ``keep_first`` the
    place with the smallest key stays; without it no copy stays.  Strings are
    compared as they stand in the input, and never across texts.  ``removed``
    are the ranges that are gone, in order and apart from each other.

    Null and empty texts count as empty and keep all.  Keys may repeat or be
    null.  Rows equal in key and text are copies of each other, too; with
    ``keep_first`` all of them keep what the first keeps.  ``length`` is at
    least 24.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_name"))
    spans = texts.restartable(_spans(docs, length, keep_first, array_bytes))
    changed = texts.sieve(spans, "t")("text_name")

    @F.arrow_udf(f"struct<kept:binary,removed:{_SPANS}>")
    def cut(column: pa.Array, spans: pa.Array) -> pa.Array:
        kept, lists = [], []
        for data, own in zip(column, spans):
            data, own = data.as_buffer(), own.values
            start, end = (np.zeros(0, np.int64),) * 2 if own is None else merged(*(own.field(k).to_numpy() for k in ("start", "end")))
            edges = zip([0, *end.tolist()], [*start.tolist(), data.size])
            kept.append(b"".join([data[a:b] for a, b in edges]))
            lists.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(lists, kind)], ["kept", "removed"])

    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    same = F.col("key").eqNullSafe(F.col("k")) & (F.col("text_name") == F.col("t"))
    some = docs.where(changed).join(spans, same, "left").select("key", data.alias("data"), cut(data, "spans").alias("c"))
    some = some.select("key", F.octet_length("data").cast("bigint").alias("n_bytes"), "c.kept", "c.removed")
    none = docs.where(~changed).select("key", F.octet_length(data).cast("bigint").alias("n_bytes"), data.alias("kept"), F.array().cast(_SPANS).alias("removed"))
    return some.unionByName(none).withColumnRenamed("key", key)
