"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens are compared by the bytes that they cover.  Where a token of each ends
at the same byte, the two are linked and the text is cut; between two cuts lie
the smallest groups of tokens that cover the same bytes.  All texts of a batch
are merged in lockstep: one vector holds a pair of pointers for each text, and
every step moves all of them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, functions as F

from barflow.llm import texts, word_ids
from barflow.llm.word_ids import BLANK, DIGIT, LETTER, QUOTE, SIGN, SPACE, WIDE

# Tokens after which a long text gets another pair of pointers, so that a step always moves many.
STRIDE = 128

# Links of the commonest pairs are looked up where texts are read; all others are joined.
COMMON_PAIRS = 1_000_000
ROWS = 500  # texts whose links are looked up together
SLICE_BYTES = 1 << 19  # text that is aligned together
MOST_WORDS = 250_000  # that a worker remembers for each tokenizer

# Kinds of neighbouring bytes between which the byte-level tokenizer always cuts: runs of letters, of digits and of
# signs, each with one space before it.  An apostrophe may belong to the letters after it.
_CUTS = np.zeros((7, 7), bool)
_CUTS[LETTER, [DIGIT, QUOTE, SIGN]] = _CUTS[DIGIT, [LETTER, QUOTE, SIGN]] = _CUTS[SIGN, [LETTER, DIGIT]] = True
_CUTS[QUOTE, DIGIT] = True
_CUTS[LETTER : SIGN + 1, [SPACE, BLANK]] = True

_ALIGNED = "struct<a:array<int>,b:array<int>,a_cuts:array<int>,b_cuts:array<int>>"
_workers: dict = {}


@dataclass
class Tokenizers:
    """Both tokenizers of a worker with the number of bytes of each token."""

    a: word_ids.WordIds
    b: word_ids.WordIds
    a_size: np.ndarray
    b_size: np.ndarray


def _tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    key = hashlib.sha256(byte_level.encode() + pieces).digest()
    if key not in _workers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        a = Tokenizer.from_str(byte_level)
        b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        vocabulary = a.get_vocab(with_added_tokens=True)
        a_size = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            a_size[i] = len(token)  # each byte is written as one character
        b_size = np.array([1 if b.is_byte(i) else 0 if b.is_control(i) or b.is_unknown(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
                           for i in range(b.get_piece_size())])

        def encode(words: list[str]) -> list[list[int]]:
            """Words with a space before them, which the model adds by itself except to nothing."""
            found = b.encode([word[1:] for word in words], num_threads=1)
            return [ids if len(word) > 1 else [b.piece_to_id("▁")] for ids, word in zip(found, words)]

        _workers[key] = Tokenizers(word_ids.WordIds(word_ids.encoder(a, spaced="Ġ"), MOST_WORDS), word_ids.WordIds(encode, MOST_WORDS), a_size, b_size)
    return _workers[key]


def _runs(cut: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the parts between cuts; texts are cut from each other as well."""
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(cut))


def _byte_level_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kind = word_ids.KIND[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = _CUTS[kind[:-1], kind[1:]]
    cut |= (kind <= BLANK) & word_ids.after_wide(data)
    # A single line break stands alone before an ASCII word; longer white space is left to the tokenizer.
    sign = (kind >= LETTER) & (kind < WIDE)
    cut[2:] |= sign[:-2] & (kind[1:-1] == BLANK) & sign[2:]
    return _runs(cut, offsets)


def _piece_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """No piece has a space after another character."""
    cut = np.zeros(len(data), bool)
    cut[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
    return _runs(cut, offsets)


def _tokens(words: word_ids.WordIds, size: np.ndarray, data: np.ndarray, offsets: np.ndarray, runs) -> tuple[np.ndarray, ...]:
    """Ids of all texts' tokens, the first token of each text, and the bytes that each text's tokens cover."""
    starts, ends = runs(data, offsets)
    ids, number = words.of(data, starts, ends)
    first = np.concatenate([[0], np.cumsum(number)])[np.searchsorted(starts, offsets)]
    covered = np.concatenate([[0], np.cumsum(size[ids])])[first]
    return ids, first, np.diff(covered)


def lockstep(a_ends: np.ndarray, a_first: np.ndarray, b_ends: np.ndarray, b_first: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of A and of B that end at the same byte.

    ``a_ends`` are the ends of the tokens of all texts, one text after the
    other, and ``a_first`` the first token of each text and the number of all
    tokens; ``b_ends`` and ``b_first`` likewise.  Both sides of a text cover the
    same bytes.  A long text is entered at several places where tokens of both
    sides end, so that no text keeps all others waiting.
    """
    there = np.flatnonzero(np.diff(a_first))
    extra = word_ids.picked(np.zeros(len(there), np.int64), np.diff(a_first)[there] // stride)
    seek = np.repeat(a_first[there], np.diff(a_first)[there] // stride) + (extra + 1) * stride - 1
    limit, entered = seek + stride, [np.stack([a_first[there], b_first[there]])]
    while len(seek):  # the next place where both end; another entry begins behind it
        partner = np.searchsorted(b_ends, a_ends[seek])
        hit = b_ends[partner] == a_ends[seek]
        entered.append(np.stack([seek[hit], partner[hit]]) + 1)
        on = ~hit & (seek + 1 < limit)
        seek, limit = seek[on] + 1, limit[on]
    i, j = np.unique(np.concatenate(entered, 1), axis=1)
    i, j = i[i < len(a_ends)], j[: np.count_nonzero(i < len(a_ends))]
    stop = np.append(i[1:], len(a_ends))
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    while len(i):
        x, y = a_ends[i], b_ends[j]
        same = x == y
        a_cut[i[same]] = b_cut[j[same]] = True
        i, j = i + (x <= y), j + (y <= x)
        live = i < stop
        if not live.all():
            i, j, stop = i[live], j[live], stop[live]
    return np.flatnonzero(a_cut), np.flatnonzero(b_cut)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))


def _ragged(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def _slices(files: tuple[str, bytes], column: pa.Array) -> Iterator[pa.StructArray]:
    """Aligned tokens of texts that have a space before them, half a megabyte at a time."""
    both = _tokenizers(*files)
    for start, stop in texts.slices(column, SLICE_BYTES):
        data, offsets = texts.utf8(column[start:stop])
        a, a_first, a_bytes = _tokens(both.a, both.a_size, data, offsets, _byte_level_words)
        b, b_first, b_bytes = _tokens(both.b, both.b_size, data, offsets, _piece_words)
        good = (a_bytes == np.diff(offsets)) & (b_bytes == np.diff(offsets))
        if not good.all():
            a, b = a[np.repeat(good, np.diff(a_first))], b[np.repeat(good, np.diff(b_first))]
            a_first, b_first = (np.concatenate([[0], np.cumsum(np.diff(x) * good)]) for x in (a_first, b_first))
        i, j = lockstep(np.cumsum(both.a_size[a]), a_first, np.cumsum(both.b_size[b]), b_first)
        groups = np.searchsorted(i, a_first)
        own = np.repeat(np.arange(stop - start), np.diff(groups))
        yield pa.StructArray.from_arrays([_lists(a, a_first), _lists(b, b_first), _lists(i + 1 - a_first[own], groups),
                                          _lists(j + 1 - b_first[own], groups)], ["a", "b", "a_cuts", "b_cuts"])


def _files(byte_level_file: str, piece_file: str):
    """Both tokenizers' files, sent to the executors."""
    with open(byte_level_file, encoding="utf-8") as byte_level, open(piece_file, "rb") as pieces:
        return SparkContext.getOrCreate().broadcast((byte_level.read(), pieces.read()))


def _spaced(text: str | Column) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.length(text) > 0, F.concat(F.lit(" "), text))


def aligned(text: str | Column, byte_level_file: str, piece_file: str) -> Column:
    """Struct (a, b, a_cuts, b_cuts): both token lists of a space and the text, and where they are cut into groups.

    Group k holds the tokens of ``a`` before place ``a_cuts[k]`` and after the
    group before it, and likewise of ``b``.  The last tokens of a group are
    linked; no other two end at the same byte.  Special tokens' names in a text
    are plain text.  A null or empty text, and one that the tokens of either
    side do not spell, has no tokens.
    """
    files = _files(byte_level_file, piece_file)

    @F.arrow_udf(_ALIGNED)
    def align(column: pa.Array) -> pa.Array:
        kind = pa.struct([(k, pa.list_(pa.int32())) for k in ("a", "b", "a_cuts", "b_cuts")])
        return pa.concat_arrays([*_slices(files.value, column), pa.array([], kind)])

    return align(_spaced(text))


def written(a: np.ndarray, a_first: np.ndarray, b: np.ndarray, b_first: np.ndarray, i: np.ndarray, j: np.ndarray) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; i and j are the last tokens of all groups."""
    before = lambda cuts, size: np.diff(np.concatenate([[-1], cuts])) if size else np.zeros(0, np.int64)
    a_group, b_group = np.repeat(np.arange(len(i)), before(i, len(a))), np.repeat(np.arange(len(j)), before(j, len(b)))
    a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    a_mark[i], b_mark[j] = 1, 2
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.concatenate([[-1], j])[a_group] + 1] = 3 * a.astype(np.int64) + a_mark
    order[np.arange(len(b)) + i[b_group] + 1] = 3 * b.astype(np.int64) + b_mark
    known, place = np.unique(order, return_inverse=True)
    names = np.array([f"{x // 3}{',|;'[x % 3]}" for x in known.tolist()], object)[place].tolist()
    ends = (a_first + b_first).tolist()
    return ["".join(names[x:y])[:-1] for x, y in zip(ends, ends[1:])]


def link_statistics(docs: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text", common: int = COMMON_PAIRS) -> DataFrame:
    """How each text is aligned, and how usual its links are in the whole corpus.

    Rows (key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).
    The count of a pair of ids is the number of links between them in all
    texts; ``n_best`` are the links whose count is the highest of their B id,
    and ``count_sum`` adds up the counts of all links.  Texts without tokens
    have zeros and an empty digest.  Keys may repeat or be null: each row is
    counted and returned by itself.

    Texts are tokenised once.  The commonest pairs, a bounded number, are
    looked up where texts are read; no other pair is hot, and they are joined.
    """
    files = _files(byte_level_file, piece_file)
    both = _tokenizers(*files.value)
    # A pair is one number, which takes half the memory if the vocabularies allow it.
    width = len(both.b_size)
    kind, number_type = ("int", np.int32) if len(both.a_size) * width < 1 << 31 else ("bigint", np.int64)

    @F.arrow_udf(f"struct<n_a:bigint,n_b:bigint,n_groups:bigint,groups_sha256:string,pairs:array<{kind}>>")
    def described(column: pa.Array) -> pa.Array:
        parts = []
        for part in _slices(files.value, column):
            (a, a_first), (b, b_first), (i, groups), (j, _) = map(_ragged, part.flatten())
            own = np.repeat(np.arange(len(part)), np.diff(groups))
            i, j = i + a_first[own] - 1, j + b_first[own] - 1
            digests = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in written(a, a_first, b, b_first, i, j)]
            pairs = pa.ListArray.from_arrays(pa.array(groups.astype(np.int32)), pa.array((a[i].astype(np.int64) * width + b[j]).astype(number_type)))
            parts.append([*(pa.array(np.diff(x)) for x in (a_first, b_first, groups)), pa.array(digests, pa.string()), pairs])
        kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.from_numpy_dtype(number_type))]
        columns = [pa.concat_arrays([*(part[k] for part in parts), pa.array([], kind)]) for k, kind in enumerate(kinds)]
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(columns, ["n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    rows = docs.select(F.col(key).alias("key"), described(_spaced(text)).alias("d"))
    rows = texts.restartable(rows.select("key", "d.*", F.monotonically_increasing_id().alias("row")))
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    of_b = F.col("pair") % width
    # One row for each id of B's vocabulary, so the broadcast is bounded.
    highest = counts.groupBy(of_b.alias("b")).agg(F.max("count").alias("highest"))
    counts = texts.restartable(counts.join(F.broadcast(highest), of_b == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    size = F.floor(8 * F.log2("count"))
    steps = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True)
    kept = int(np.searchsorted(np.cumsum([r["count"] for r in steps]), common, "right"))
    least = steps[kept - 1]["size"] if kept else 1 << 20
    frequent = counts.where(size >= least).toPandas().sort_values("pair")
    shared = SparkContext.getOrCreate().broadcast(tuple(frequent[k].to_numpy(dtype) for k, dtype in (("pair", number_type), ("count", np.int64), ("best", bool))))

    @F.arrow_udf(f"struct<n_best:bigint,count_sum:bigint,rare:array<{kind}>>")
    def weighed(column: pa.Array) -> pa.Array:
        pairs, number, best = shared.value

        def weigh(column: pa.Array) -> pa.Array:
            own, first = _ragged(column)
            row = np.repeat(np.arange(len(column)), np.diff(first))
            at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
            known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            total = lambda values: np.bincount(row[known], values, len(column)).astype(np.int64)
            left = np.concatenate([[0], np.cumsum(np.bincount(row[~known], minlength=len(column)))]).astype(np.int32)
            return pa.StructArray.from_arrays([pa.array(total(best[at[known]])), pa.array(total(number[at[known]])),
                                               pa.ListArray.from_arrays(pa.array(left), pa.array(own[~known]))], ["n_best", "count_sum", "rare"])

        return pa.concat_arrays([weigh(column[start : start + ROWS]) for start in range(0, max(1, len(column)), ROWS)])

    found = rows.withColumn("w", weighed("pairs")).select("row", "key", "n_a", "n_b", "n_groups", "groups_sha256", "w.*")
    rare = (found.select("row", F.explode("rare").alias("pair")).join(counts.where(size < least), "pair").groupBy("row")
            .agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("count").alias("more")))
    return found.join(rare, "row", "left").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
