"""Groups of documents whose word shingles overlap: an exact Jaccard join by T-occurrence search.

Deal the shingles of each set into cells, more of them than similar sets have
differences.  Two sets with similarity of at least p then have a whole cell in
common, and one of the first few if all cells of the corpus are ordered in one
way.  Spark brings the sets that share such a cell together, and a DivideSkip search over inverted lists finds the links among
them: short lists are merged, and only documents that occur in them often
enough are looked up in the long ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, functions as F

from barflow.llm import texts
from barflow.llm.components import connected

# Shingles that one task searches among; larger gatherings are split over several tasks.
TASK_SHINGLES = 1_000_000
COMMON_SHINGLES = 1_000_000

# From the bytes and row offsets of texts to sorted hashes and the row offsets of the sets.
Sets = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def set_names(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set that does not depend on anything but its members."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(texts.mix(values))])
    return texts.mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def first_cells(values: np.ndarray, offsets: np.ndarray, percent: int, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the first cells of each set in the order of the corpus, and the offsets of the sets.

    Sets of like size deal their shingles into equally many hashed cells; a
    cell's key stands for all that it holds.  Two sets with
    ``100 * shared >= percent * union`` differ in no more shingles than
    ``100 - percent`` hundredths of the union, and each of these changes one
    cell.  So they have one of their first cells in common if each gives one
    more than that.  Any order will do.  This one takes cells with many rare
    shingles first, so that hardly any others agree, and passages which many
    documents quote come last.
    """
    known, rank = common
    size = np.diff(offsets)
    weight = np.ones(len(values), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        weight += int(rank.max()) - np.where(known[at] == values, rank[at], 0)
    content = texts.mix(values ^ np.uint64(0x9FB21C651E98DF25))
    place = (texts.mix(values ^ np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(32)).astype(np.int64)
    level = np.floor(np.log2(np.maximum(size, 1))).astype(np.int64)
    keys, rows = [], []
    # Two sets meet at the level of the smaller one, so sets also give cells at lower levels that a partner may have.
    for down in range(1 + int(np.ceil(np.log2(100 / percent)))):
        at = level - down
        there = (size > 0) & (at >= 0) & (percent * size <= 100 * ((2 << np.maximum(at, 0)) - 1))
        if not there.any():
            continue
        own, at = np.flatnonzero(there), at[there]
        most = ((2 << at) - 1) * (100 - percent) // percent
        cells = most + 1 + most // 4
        first = np.minimum(size[own] * (100 - percent) // percent, most) + 1
        base = np.cumsum(cells) - cells
        member = np.repeat(there, size)
        row = np.repeat(np.arange(len(own)), size[own])
        cell = base[row] + (place[member] * cells[row] >> 32)
        total = lambda x: np.bincount(cell, x, int(cells.sum())).astype(np.uint64)
        row = np.repeat(np.arange(len(own)), cells)
        name = (np.arange(len(row)) - base[row] << 6 | at[row]).astype(np.uint64)
        held = total(content[member] >> np.uint64(32)) << np.uint64(32) ^ total(content[member] & np.uint64(0xFFFFFFFF))
        key = texts.mix(held + texts.mix(name + np.uint64(1)))
        light = np.uint64(0xFFFF) - np.minimum(total(weight[member]), np.uint64(0xFFFF))
        order = np.lexsort((light << np.uint64(48) | key >> np.uint64(16), row))
        order = order[np.arange(len(row)) - base[row] < first[row]]
        keys.append(key[order])
        rows.append(own[row[order]])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    key, row = np.concatenate(keys), np.concatenate(rows)
    return key[np.argsort(row, kind="stable")], np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(size)))])


def profiles(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """How many shingles of each set fall into each of some hashed cells, at most 255; large sets have more cells.

    Cells are numbered so that neighbours merge when the number of cells is halved.
    """
    size = np.diff(offsets)
    cells = 1 << np.clip(np.floor(np.log2(np.maximum(size, 2))).astype(np.int64) - 1, 5, 20)
    base = np.cumsum(cells) - cells
    row = np.repeat(np.arange(len(size)), size)
    cell = base[row] + ((texts.mix(values ^ np.uint64(0x2545F4914F6CDD1D)) >> np.uint64(32)).astype(np.int64) * cells[row] >> 32)
    count = np.minimum(np.bincount(cell, minlength=int(cells.sum())), 255).astype(np.uint8).tobytes()
    return [count[a : a + n] for a, n in zip(base.tolist(), cells.tolist())]


def may_be_similar(profile: list[bytes], size: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be linked with another, judged by their profiles; no set that is linked is left out.

    Two profiles differ by no more than the sets do, and the sets of a link
    differ in few shingles.  Their numbers of cells are equal or double.
    """
    cells = np.array([len(p) for p in profile])
    found = np.zeros(len(profile), bool)
    for n in np.unique(cells):
        own, other = np.flatnonzero(cells == n), np.flatnonzero((cells == n) | (cells == 2 * n))
        whole = np.stack([np.frombuffer(profile[k], np.uint8).reshape(n, -1).sum(1, dtype=np.int16) for k in other])
        step = max(1, (8 << 20) // (len(other) * int(n)))
        for at in range(0, len(own), step):
            some = own[at : at + step]
            differ = np.abs(whole[np.searchsorted(other, some)][:, None] - whole[None]).sum(2, dtype=np.int64)
            near = (differ * (100 + percent) <= (100 - percent) * (size[some][:, None] + size[other])) & (some[:, None] != other)
            found[some] |= near.any(1)
            found[other] |= near.any(0)
    return found


def common_shingles(docs: DataFrame, sets: Sets, most: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingles of the corpus, sorted, and how common each is as a step of a logarithmic scale.

    All texts are counted, but shingles that a worker sees once are left out
    before the shuffle.  The table only decides how many sets meet, never which
    links are found, so its bound costs no link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values[times > 1].view(np.int64)), pa.array(times[times > 1])], ["shingle", "times"])

        parts: list[np.ndarray] = []
        for batch in batches:
            column = batch.column(0)
            for start, stop in texts.slices(column):
                parts.append(sets(*texts.utf8(column[start:stop]))[0])
                if sum(map(len, parts)) > TASK_SHINGLES:
                    yield counted(parts)
                    parts = []
        if parts:
            yield counted(parts)

    counts = texts.restartable(docs.select("text").mapInArrow(count, "shingle bigint, times bigint").groupBy("shingle").agg(F.sum("times").alias("times")))
    step = F.least(F.floor(4 * F.log2("times")), F.lit(255)).alias("step")
    steps = sorted(counts.groupBy(step).count().collect(), reverse=True)
    kept = int(np.searchsorted(np.cumsum([r["count"] for r in steps]), most, "right"))
    found = counts.select("shingle", step).where(F.col("step") >= (steps[kept - 1]["step"] if kept else 256)).toArrow()
    values = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], found["step"].to_numpy().astype(np.uint8)[order]


def described(text: str, sets: Sets, percent: int, common: tuple[np.ndarray, np.ndarray]) -> Column:
    """Struct (shingles, set_id, firsts, profile) of a text; equal sets have equal ids.

    Within a batch only the first of several equal sets carries its first cells and its profile.
    """
    shared = SparkContext.getOrCreate().broadcast(common)

    @F.arrow_udf("struct<shingles:bigint,set_id:bigint,firsts:array<bigint>,profile:binary>")
    def describe(column: pa.Array) -> pa.Array:
        sizes, ids, lists, counts, cells, seen = [], [], [], [], [], set()
        for start, stop in texts.slices(column):
            values, offsets = sets(*texts.utf8(column[start:stop]))
            name = set_names(values, offsets)
            keys, cuts = first_cells(values, offsets, percent, shared.value)
            new = np.array([not (x in seen or seen.add(x)) for x in name.tolist()], bool)
            lists.append(keys[np.repeat(new, np.diff(cuts))])
            counts.append(np.where(new, np.diff(cuts), 0))
            sizes.append(np.diff(offsets))
            ids.append(name)
            cells += [profile if first else None for profile, first in zip(profiles(values, offsets), new.tolist())]
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        offsets = np.concatenate([[0], np.cumsum(join(counts, np.int64))]).astype(np.int32)
        firsts = pa.ListArray.from_arrays(offsets, pa.array(join(lists, np.uint64).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(join(sizes, np.int64)), pa.array(join(ids, np.int64)), firsts, pa.array(cells, pa.binary())],
                                          ["shingles", "set_id", "firsts", "profile"])

    return describe(F.col(text))


def divide_skip(values: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Component label of each set, where ``100 * shared >= percent * union`` links two sets.

    For each set the lists of its shingles are taken from short to long.  A
    partner must occur in most of them, so it occurs several times in the short
    ones; these are merged (their sorted runs by one stable sort), and the
    partners found are probed in the long lists by binary search.  Sets that
    are connected already need no search for each other.
    """
    n = len(offsets) - 1
    size = np.diff(offsets)
    label = np.arange(n)
    _, token = np.unique(values, return_inverse=True)
    order = np.argsort(token, kind="stable")
    holder = np.repeat(np.arange(n), size)[order]  # inverted lists, one after the other
    length = np.bincount(token)
    start = np.cumsum(length) - length
    places = token[order].astype(np.int64) * n + holder
    for q in np.argsort(-np.add.reduceat(length[token], offsets[:-1]) / size if len(values) else size):
        lists = token[offsets[q] : offsets[q + 1]]
        lists = lists[np.argsort(length[lists], kind="stable")]
        need = -(-percent * size[q] // 100)
        long = int(min(need - 1, need / (0.01 * np.log2(length[lists[-1]] + 1) + 1)))
        short, rest = lists[: len(lists) - long], lists[len(lists) - long :]
        short = short[length[short] > 1]
        if not len(short):
            continue
        found = np.concatenate([holder[start[t] : start[t] + length[t]] for t in short])
        found = np.sort(found[label[found] != label[q]], kind="stable")
        if not len(found):
            continue
        heads = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        times = np.diff(np.append(heads, len(found)))
        partner, times = found[heads][times >= need - long], times[times >= need - long]
        fits = 100 * np.minimum(size[partner], size[q]) >= percent * np.maximum(size[partner], size[q])
        partner, times = partner[fits], times[fits]
        if len(partner) and long:
            probe = rest[:, None].astype(np.int64) * n + partner
            at = np.minimum(np.searchsorted(places, probe), len(places) - 1)
            times = times + (places[at] == probe).sum(0)
        for p in partner[100 * times >= percent * (size[partner] + size[q] - times)]:
            if label[p] != label[q]:
                label[label == label[p]] = label[q]
    return label


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                   of_text: Sets | None = None) -> DataFrame:
    """Rows (key, n_shingles, component_id, text_hash): documents connected by ``100 * shared >= percent * union``.

    A document's set holds its distinct shingles of ``words`` words, lower-cased
    in A-Z; a shorter text is one shingle, and a text without words or a null
    text has none and stays alone.  ``component_id`` is the smallest key of the
    group.  Equal sets are joined by their 64-bit id before any search.
    ``of_text`` makes other sets than shingles from the bytes of texts.  Keys
    may repeat; each row is placed by its own text, and ``text_hash``, Spark's
    ``xxhash64`` of it, tells such rows apart.
    """
    of_text = of_text or (lambda data, offsets: texts.shingles(data, offsets, words))
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    common = common_shingles(docs, of_text)
    rows = texts.restartable(docs.select("key", F.xxhash64("text").alias("text_hash"), described("text", of_text, percent, common).alias("d")).select("key", "text_hash", "d.*"))
    sets = rows.where("shingles > 0").groupBy("set_id").agg(F.min(F.struct("key", "text_hash")).alias("of"), F.first("shingles").alias("shingles"),
                                                            F.first("profile", ignorenulls=True).alias("profile"))
    # The sets that share a first cell gather around the smallest of them.  Most first cells have one set only.
    firsts = rows.select("set_id", F.explode("firsts").alias("first"))
    leads = texts.restartable(firsts.groupBy("first").agg(F.min("set_id").alias("lead"), F.max("set_id").alias("last")).where("lead < last").select("first", "lead"))
    gathered = texts.restartable(firsts.where(texts.sieve(leads, "first")("first")).join(leads, "first").select("lead", "set_id").distinct())
    # A gathering joins that of its lead, so that fewer sets are sent to several.
    above = gathered.groupBy("set_id").agg(F.min("lead").alias("above")).select(F.col("set_id").alias("lead"), "above")
    gathered = gathered.join(above, "lead").select(F.col("above").alias("lead"), "set_id").distinct()
    members = texts.restartable(gathered.join(sets, "set_id").select("lead", "set_id", "of", "shingles", "profile"))
    parts = members.groupBy("lead").agg(F.ceil(F.sum("shingles") / TASK_SHINGLES).cast("int").alias("parts"), F.count("*").alias("members")).where("members > 1")
    # A gathering too large for one task is split, and every two parts meet in a task of their own.
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    placed = (members.join(parts, "lead").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("lead", "set_id", F.col("of.key").alias("k"), F.col("of.text_hash").alias("t"), "shingles", "profile",
                      F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def sift(table: pa.Table) -> pa.Table:
        near = may_be_similar(table["profile"].to_pylist(), table["shingles"].to_numpy(), percent)
        return table.drop_columns(["shingles", "profile"]).filter(pa.array(near))

    # Texts are sent only for sets that may be linked there.
    schema = f"lead bigint, set_id bigint, k {docs.schema['key'].dataType.simpleString()}, t bigint, low int, high int"
    placed = texts.restartable(placed.groupBy("lead", "low", "high").applyInArrow(sift, schema))
    near = docs.withColumn("text_hash", F.xxhash64("text")).where(texts.sieve(placed, "t")("text_hash"))
    # Keys may repeat, so the text is compared as well.
    whole = near.join(placed, F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("t"))).select("lead", "low", "high", "set_id", "text")

    def search(table: pa.Table) -> pa.Table:
        column = table["text"].combine_chunks()
        ids = table["set_id"].to_numpy()
        values, offsets = of_text(*texts.utf8(column))
        full = np.diff(offsets) > 0
        label = divide_skip(values, np.append(offsets[:-1][full], offsets[-1]), percent)
        ids = ids[full]
        return pa.table({"a": ids, "b": ids[label]}).filter(pa.array(ids != ids[label]))

    links = whole.groupBy("lead", "low", "high").applyInArrow(search, "a bigint, b bigint")
    found = connected(links, "a", "b")
    named = sets.select("set_id", "of.key").join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("key").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component_id")
    alone = rows.where("shingles = 0").select("key", "shingles", F.col("key").alias("component_id"), "text_hash")
    return (rows.where("shingles > 0").join(named, "set_id").select("key", "shingles", "component_id", "text_hash").unionByName(alone)
            .select(F.col("key").alias(key), F.col("shingles").alias("n_shingles"), "component_id", "text_hash"))
