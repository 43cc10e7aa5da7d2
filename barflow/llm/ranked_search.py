"""Ranked search of a set of queries over all documents, with upper bounds from hashed max-sketches.

What a term adds to a document's score does not depend on the query.  Each
document folds these amounts into a short vector: a term's hash names a
coordinate, and the largest amount there stays.  Summed over the coordinates of
a query's terms, the vector bounds the document's score from above, for all
queries and documents of a batch in one product.  Documents are then scored
exactly in the order of their bounds, until no bound reaches the scores found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, Window, functions as F

from barflow.llm import texts

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

WIDTH = 2048  # coordinates of a sketch
STEP = 16  # documents that are scored exactly for each query before its threshold is raised
BLOCK_BYTES = 1 << 20  # text of the queries that are answered in one scan
_UNKNOWN = np.iinfo(np.int64).max


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every term, lower-cased in A-Z."""
    data, offsets = texts.utf8(column)
    data = texts.LOWER[data]
    starts, ends, row = texts.words(data, offsets, BETWEEN)
    return texts.hashes(data, starts, ends), row


@dataclass
class Queries:
    """A block of queries: its distinct terms, and for each query how often it has which of them."""

    terms: np.ndarray  # sorted hashes
    first: np.ndarray  # offsets of the queries in the next two
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Queries:
        name, row = term_hashes(column)
        terms, term = np.unique(name, return_inverse=True)
        cell, times = np.unique(row * max(1, len(terms)) + term, return_counts=True)
        row, term = np.divmod(cell, max(1, len(terms)))
        return cls(terms, np.searchsorted(row, np.arange(len(column) + 1)), term, times)

    def held(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(document, term, occurrences) of the queries' terms, in order, and the number of all terms of each document."""
        name, row = term_hashes(column)
        number = np.bincount(row, minlength=len(column))
        at = np.minimum(np.searchsorted(self.terms, name), max(0, len(self.terms) - 1))
        known = self.terms[at] == name if len(self.terms) else np.zeros(len(name), bool)
        cell, times = np.unique(row[known] * max(1, len(self.terms)) + at[known], return_counts=True)
        return *np.divmod(cell, max(1, len(self.terms))), times, number


@dataclass
class Best:
    """The highest-scoring documents of each query so far, best first; empty places have score 0."""

    score: np.ndarray
    key: np.ndarray
    null: np.ndarray

    def add(self, query: np.ndarray, score: np.ndarray, key: np.ndarray, null: np.ndarray) -> None:
        """Take in new documents of some queries; equal scores are ordered by key, null last."""
        size = self.score.shape[1]
        touched, place = np.unique(query, return_inverse=True)
        row = np.concatenate([np.repeat(np.arange(len(touched)), size), place])
        score, key, null = (np.concatenate([old[touched].ravel(), new]) for old, new in ((self.score, score), (self.key, key), (self.null, null)))
        order = np.lexsort((key, null, -score, row))
        first = np.searchsorted(row[order], np.arange(len(touched)))
        keep = order[first[:, None] + np.arange(size)]
        self.score[touched], self.key[touched], self.null[touched] = score[keep], key[keep], null[keep]


def _search(queries: Queries, weight: np.ndarray, documents: int, tokens: int, top: int, batches: Iterator[pa.RecordBatch]) -> Best:
    """The best documents of a partition for each query."""
    number = len(queries.first) - 1
    best = Best(np.zeros((number, top), np.int64), np.full((number, top), _UNKNOWN), np.ones((number, top), bool))
    place = (texts.mix(queries.terms) % np.uint64(WIDTH)).astype(np.int64)
    asked = np.zeros((WIDTH, number), np.float32)
    np.add.at(asked, (place[queries.term], np.repeat(np.arange(number), np.diff(queries.first))), queries.times)
    for batch in batches:
        keys, column = batch.columns
        for start, stop in texts.slices(column):
            document, term, times, length = queries.held(column[start:stop])
            if not len(document):
                continue
            norm = 25 + (75 * length * documents) // tokens
            gain = weight[term] * ((1_000_000_000 * times) // (1000 * times + 8 * norm[document]))
            sketch = np.zeros((stop - start, WIDTH), np.float32)
            np.maximum.at(sketch, (document, place[term]), gain)
            bound = (sketch @ asked).T
            bound += bound / 1024 + 1  # more than single precision loses
            order = np.argsort(-bound, axis=1, kind="stable")
            cell = document * len(queries.terms) + term
            key = keys[start:stop]
            null = key.is_null().to_numpy(zero_copy_only=False)
            key = key.fill_null(_UNKNOWN).to_numpy(zero_copy_only=False)
            live = np.arange(number)
            for at in range(0, stop - start, STEP):
                found = order[live, at : at + STEP]
                open_ = bound[live[:, None], found] >= np.maximum(best.score[live, -1:], 2)  # a bound of 1 is no term
                if not open_.any():
                    break
                query, found = np.repeat(live, open_.sum(1)), found[open_]
                live = live[open_.all(1)]
                size = np.diff(queries.first)[query]
                pair = np.repeat(np.arange(len(query)), size)
                own = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size) + queries.first[query][pair]
                wanted = found[pair] * len(queries.terms) + queries.term[own]
                there = np.minimum(np.searchsorted(cell, wanted), len(cell) - 1)
                there, own, pair = (x[cell[there] == wanted] for x in (there, own, pair))
                score = np.zeros(len(query), np.int64)
                np.add.at(score, pair, gain[there] * queries.times[own])
                good = score > 0
                if good.any():
                    best.add(query[good], score[good], key[found[good]], null[found[good]])
                if not len(live):
                    break
    return best


def ranked(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text",
           top: int = 10) -> DataFrame:
    """Rows (query_key, rank, key, score): the ``top`` documents of each query, of those that hold any of its terms.

    The score is a BM25 formula in whole numbers.  With N documents that have a
    term, L terms in all, n terms in a document, and df documents that hold a
    term, its weight is w = floor(1000 ln((2N + 2) / (2 df + 1))), a document's
    norm is m = 25 + 75nN div L, and tf occurrences add
    w (10^9 tf div (1000 tf + 8m)).  Terms that a query repeats count as often.

    Equal scores are ranked by key, null keys last.  Null and empty texts are
    never found.  Equal rows of ``queries`` are answered once; different texts
    with one key are answered each, and a query without terms has no rows.
    Queries are sent to all tasks in blocks of about a megabyte.
    """
    asked = queries.select(F.col(query_key).alias("item"), F.coalesce(query_text, F.lit("")).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    docs = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    found = [_ranked(docs, asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k), top) for k in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(F.col("item").alias(query_key), "rank", F.col("key").alias(key), "score")


def _ranked(docs: DataFrame, asked: DataFrame, top: int) -> DataFrame:
    context = SparkContext.getOrCreate()
    block = asked.toArrow()
    queries = context.broadcast(Queries.of(block["text"].combine_chunks()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each term; behind them, documents with terms, and terms."""
        terms = len(queries.value.terms)
        total = np.zeros(terms + 2, np.int64)
        for batch in batches:
            column = batch.column(0)
            for start, stop in texts.slices(column):
                _, term, _, length = queries.value.held(column[start:stop])
                total += np.concatenate([np.bincount(term, minlength=terms), [np.count_nonzero(length), length.sum()]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms + 2)), pa.array(total)], ["term", "n"])

    terms = len(queries.value.terms)
    total = np.zeros(terms + 2, np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    documents, tokens = int(total[-2]), int(total[-1])
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in total[:terms].tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _search(queries.value, weight, documents, tokens, top, batches)
        query, place = np.nonzero(best.score)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best.key[query, place], mask=best.null[query, place]), pa.array(best.score[query, place])],
                                         ["query", "key", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    found = docs.mapInArrow(search, "query bigint, key bigint, score bigint").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    items = block.select(["item"]).append_column("query", pa.array(np.arange(len(block))))
    # As many rows as the block has queries, so the broadcast is bounded.
    return found.join(F.broadcast(docs.sparkSession.createDataFrame(items)), "query").select("item", "rank", "key", "score")
