"""Language-model scoring with context-tree weighting over bytes.

The next byte is predicted bit by bit.  Every bit has a Krichevsky-Trofimov
estimate in each context of zero to ``DEPTH`` preceding bytes, and the tree
weighs the estimates of all depths by how well they explain the training texts.

All contexts of the corpus are kept, so the tree grows with it and stays
distributed.  It is cut below its first ``TOP`` bytes: the subtrees are weighed
where Spark puts them, and only what they pass up, at most one row for each bit
after ``TOP`` bytes, is weighed centrally.  Texts are dealt into parts of a few
megabytes; each part asks the tree once for every distinct byte in context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, functions as F

from barflow.llm import texts

DEPTH = 5
TOP = 2
PART_BYTES = 16 << 20
CHUNK = 200_000  # bytes in context that are weighed at a time, more if one subtree holds more

_LOG_2 = np.log(2)
_TREE = "gram bigint, chances binary, node struct<zeros:double,ones:double,evidence:double>"


def normal(text: bytes | None) -> bytes:
    """The scored form of a text: words in small letters (A-Z), a space after each, and an end mark."""
    return b" ".join([*(text or b"").lower().split(), b"\n"])


def _grams(column: pa.Array, depth: int = DEPTH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of texts as the code of each byte with its ``depth`` bytes before it, the texts' offsets with them.

    Before a text stand end marks.
    """
    raw = column.cast(pa.large_binary())
    for start, stop in texts.slices(column):
        parts = [b"\n" * depth + normal(text) for text in raw[start:stop].to_pylist()]
        data = np.frombuffer(b"".join(parts), np.uint8)
        code = np.zeros(len(data), np.int64)
        for k in range(depth + 1):
            code[depth:] |= data[depth - k : len(data) - k].astype(np.int64) << (8 * k)
        sizes = np.array([len(x) for x in parts])
        inside = np.ones(len(data), bool)
        ahead = (np.cumsum(sizes) - sizes)[:, None] + np.arange(depth)
        inside[ahead.ravel()] = False
        yield code[inside], np.concatenate([[0], np.cumsum(sizes - depth)])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, to about ten digits."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.918938533204673 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the KT estimator gives to a sequence with these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def _bits(gram: np.ndarray, context: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the bytes: its node, which is the ``context`` bytes before and the bits so far, and whether it is one."""
    byte, before = gram & 255, (gram >> 8 & ((1 << 8 * context) - 1)) << 8
    for k in range(8):
        yield before | 1 << k | byte >> (8 - k), (byte >> (7 - k) & 1).astype(bool)


def weigh(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, deepest: int, first: int):
    """Weigh the estimates of all contexts of ``first`` to ``deepest`` bytes.

    ``node`` are the distinct nodes after ``deepest`` bytes and ``below`` the
    evidence of longer contexts, if there are any.  Returns (node, zeros, ones,
    evidence) after ``first`` bytes, and for each given node the chance of a one
    as ``mixed + open * (chance by longer contexts)``, or ``last`` where longer
    contexts never reached the node; that is NaN where none reached it.
    """
    levels, parents, weights = [(node, zeros, ones)], [], []
    for d in reversed(range(first, deepest)):
        shorter = (node >> 8 & ((1 << 8 * d) - 1)) << 8 | node & 255
        node, up = np.unique(shorter, return_inverse=True)
        zeros, ones = (np.bincount(up, x, len(node)) for x in (zeros, ones))
        levels.append((node, zeros, ones))
        parents.append(up)
    for at, (_, zeros, ones) in enumerate(levels):
        whole = own = _evidence(zeros, ones)
        if below is not None:
            whole = np.logaddexp(own, below) - _LOG_2
        weights.append(np.exp(own - _LOG_2 - whole) if below is not None else np.ones(len(own)))
        if at < len(parents):
            below = np.bincount(parents[at], whole, len(levels[at + 1][0]))
    size = len(levels[-1][0])
    mixed, open_, last = np.zeros(size), np.ones(size), np.full(size, np.nan)
    for at in reversed(range(len(levels))):
        if at < len(parents):
            mixed, open_, last = (x[parents[at]] for x in (mixed, open_, last))
        _, zeros, ones = levels[at]
        one, seen = (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0
        last = np.where(seen, mixed + open_ * one, last)
        mixed = np.where(seen, mixed + open_ * weights[at] * one, mixed)
        open_ = np.where(seen, open_ * (1 - weights[at]), open_)
    return (*levels[-1], whole), (mixed, open_, last)


def _subtrees(gram: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Weigh whole subtrees: the chance of each bit of every gram, and what the subtrees pass up."""
    nodes, taken = zip(*_bits(gram, DEPTH))
    node, at = np.unique(np.concatenate(nodes), return_inverse=True)
    taken, n = np.concatenate(taken), np.tile(n, 8)
    ones = np.bincount(at, n * taken, len(node))
    zeros = np.bincount(at, n, len(node)) - ones
    (root, *passed), (_, _, one) = weigh(node, zeros, ones, None, DEPTH, TOP + 1)
    chances = np.where(taken, one[at], 1 - one[at]).reshape(8, -1).T.astype(np.float32)
    upper, up = np.unique((root >> 8 & ((1 << 8 * TOP) - 1)) << 8 | root & 255, return_inverse=True)
    passed = pa.StructArray.from_arrays([pa.array(np.bincount(up, x, len(upper))) for x in passed], ["zeros", "ones", "evidence"])
    offsets = pa.py_buffer(np.arange(0, 32 * len(gram) + 1, 32, dtype=np.int32))
    chances = pa.Array.from_buffers(pa.binary(), len(gram), [None, offsets, pa.py_buffer(np.ascontiguousarray(chances))])
    names = ["gram", "chances", "node"]
    yield pa.RecordBatch.from_arrays([pa.array(gram), chances, pa.nulls(len(gram), passed.type)], names)
    yield pa.RecordBatch.from_arrays([pa.array(upper), pa.nulls(len(upper), pa.binary()), passed], names)


def _weigh_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weigh rows (root, gram, n) that come subtree by subtree."""
    root, gram, n = (np.zeros(0, np.int64) for _ in range(3))
    for batch in batches:
        root, gram, n = (np.concatenate([x, y.to_numpy()]) for x, y in zip((root, gram, n), batch.columns))
        whole = int(np.searchsorted(root, root[-1])) if len(root) else 0  # the last subtree may go on
        if whole >= CHUNK:
            yield from _subtrees(gram[:whole], n[:whole])
            root, gram, n = root[whole:], gram[whole:], n[whole:]
    if len(gram):
        yield from _subtrees(gram, n)


def _sums(gram: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(gram, kind="stable")
    gram, n = gram[order], n[order]
    heads = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
    return gram[heads], np.add.reduceat(n, heads)


def _distinct(part: pa.Table) -> pa.Table:
    """The distinct grams of a part's texts, with how often the texts to learn from hold them."""
    found = []
    for batch in part.to_batches():
        learned, row = batch["learned"].to_numpy(zero_copy_only=False).astype(np.int64), 0
        for code, offsets in _grams(batch["text"]):
            rows = len(offsets) - 1
            marked, n = np.unique(code << 1 | np.repeat(learned[row : row + rows], np.diff(offsets)), return_counts=True)
            found.append(_sums(marked >> 1, n * (marked & 1)))
            row += rows
    gram, n = _sums(*map(np.concatenate, zip(*found)))
    lists = [pa.array([x]) for x in (gram, n.astype(np.int32))]
    return pa.table([part["part"][:1], *lists], ["part", "gram", "n"])


def _scored(part: pa.Table, chances: pa.Table) -> pa.Table:
    """Sum up the log chances of each text's bytes."""
    known, value = (chances[name].to_numpy() for name in ("gram", "chance"))
    order = np.argsort(known)
    known, value = known[order], value[order].astype(float)
    sums = [np.add.reduceat(value[np.searchsorted(known, code)], offsets[:-1])
            for batch in part.to_batches() for code, offsets in _grams(batch["text"])]
    return pa.table([part["key"], pa.array(np.concatenate(sums))], ["key", "score"])


def _chance(tree: DataFrame) -> Column:
    """log10 chance of a gram's byte, from the chances of its bits in its subtree and the contexts above."""
    upper = (tree.where("node is not null").groupBy("gram")
             .agg(*[F.sum(f"node.{name}").alias(name) for name in ("zeros", "ones", "evidence")]).toArrow().sort_by("gram"))
    node, *counts = (upper[name].to_numpy() for name in ("gram", "zeros", "ones", "evidence"))
    mixed, open_, last = weigh(node, *counts, TOP, 0)[1]
    shared = SparkContext.getOrCreate().broadcast((node, mixed, open_, np.where(np.isnan(last), 0.5, last)))

    @F.arrow_udf("float")
    def chance(gram: pa.Array, chances: pa.Array) -> pa.Array:
        node, mixed, open_, last = shared.value
        below = np.frombuffer(b"".join(chances.to_pylist()), np.float32).reshape(-1, 8).astype(float)
        total = np.zeros(len(gram))
        for k, (wanted, one) in enumerate(_bits(gram.to_numpy(), TOP)):
            at = np.searchsorted(node, wanted)
            above = np.where(one, mixed[at], 1 - open_[at] - mixed[at])
            only = np.where(one, last[at], 1 - last[at])
            total += np.log10(np.where(np.isnan(below[:, k]), only, above + open_[at] * below[:, k]))
        return pa.array(total.astype(np.float32))

    return chance("gram", "chances")


def log_probabilities(docs: DataFrame, learned: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, score): log10 probability of each whole text and its end, by a tree of the texts for which ``learned`` holds.

    A null text counts as empty.  Every row is scored on its own, so repeated
    and null keys stay.  Without texts to learn from, all bytes are equally likely.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    part = F.pmod(F.xxhash64(key, text), F.lit(size // PART_BYTES + 1))
    dealt = docs.select(part.alias("part"), F.col(key).alias("key"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col(text).alias("text"))
    lists = texts.restartable(dealt.drop("key").groupBy("part").applyInArrow(_distinct, "part bigint, gram array<bigint>, n array<int>"))
    counts = lists.select(F.inline(F.arrays_zip("gram", "n"))).groupBy("gram").agg(F.sum("n").alias("n"))
    root = F.shiftright("gram", 8).bitwiseAND((1 << 8 * (TOP + 1)) - 1)
    tree = texts.restartable(counts.select(root.alias("root"), "gram", "n").repartition("root").sortWithinPartitions("root").mapInArrow(_weigh_sorted, _TREE))
    chances = tree.where("node is null").select("gram", _chance(tree).alias("chance"))
    asked = lists.select("part", F.explode("gram").alias("gram")).join(chances, "gram")
    result = f"key {docs.schema[key].dataType.simpleString()}, score double"
    return dealt.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(_scored, result).withColumnRenamed("key", key)
