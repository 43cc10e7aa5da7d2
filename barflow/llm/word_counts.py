"""Unigram log probabilities of texts from exact word counts over a corpus.

The commonest words, a bounded number, are looked up where a text is read.
The others are joined with their counts, so no join key is hot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, functions as F

from barflow.llm import texts

END = np.int64(0)  # stands for the end of a text
_WORD = "array<struct<word:bigint,times:bigint>>"


def _counted(column: pa.Array):
    """(word, times, row, number of rows) of the distinct words of each text, its end among them."""
    for start, stop in texts.slices(column):
        data, offsets = texts.utf8(column[start:stop])
        data = texts.LOWER[data]
        starts, ends, row = texts.words(data, offsets)
        word = np.concatenate([texts.hashes(data, starts, ends).view(np.int64), np.full(stop - start, END)])
        row = np.concatenate([row, np.arange(stop - start)])
        order = np.lexsort((word, row))
        word, row = word[order], row[order]
        heads = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (row[1:] != row[:-1])]))
        yield word[heads], np.diff(np.append(heads, len(word))), row[heads], stop - start


def _lists(parts: list) -> pa.Array:
    word, times, sizes = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 3
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(word), pa.array(times)], ["word", "times"]))


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """Rows (word, count): hashed words of all texts; the word 0 is the end of a text."""
    def count(batches):
        for batch in batches:
            for word, times, _, _ in _counted(batch.column(0)):
                order = np.argsort(word, kind="stable")
                word, times = word[order], times[order]
                heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                yield pa.RecordBatch.from_arrays([pa.array(word[heads]), pa.array(np.add.reduceat(times, heads))], ["word", "count"])

    return docs.select(text).mapInArrow(count, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def unigram_scores(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", common: int = 500_000) -> DataFrame:
    """Rows (key, n_tokens, n_known, train_tokens, base_score) with add-one smoothing over the words of ``training``.

    A token is a word or the end of the text.  Null texts count as empty.
    """
    counts = texts.restartable(count_words(training, text))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    steps = sorted(counts.groupBy(F.floor(16 * F.log2("count")).alias("size")).count().collect(), reverse=True)
    kept = int(np.searchsorted(np.cumsum([r["count"] for r in steps]), common, "right"))
    least = steps[kept - 1]["size"] if kept else 1 << 20
    frequent = counts.where(F.floor(16 * F.log2("count")) >= least).toArrow().sort_by("word")
    shared = SparkContext.getOrCreate().broadcast((frequent["word"].to_numpy(), frequent["count"].to_numpy()))

    @F.arrow_udf(f"struct<tokens:bigint,known:bigint,logs:double,rare:{_WORD}>")
    def look_up(column: pa.Array) -> pa.Array:
        words, number = shared.value
        tokens, known, logs, rare = [], [], [], []
        for word, times, row, rows in _counted(column):
            at = np.minimum(np.searchsorted(words, word), max(0, len(words) - 1))
            found = words[at] == word if len(words) else np.zeros(len(word), bool)
            tokens.append(np.bincount(row, times, rows).astype(np.int64))
            known.append(np.bincount(row[found], times[found], rows).astype(np.int64))
            logs.append(np.bincount(row[found], times[found] * np.log10(number[at[found]] + 1), rows))
            rare.append((word[~found], times[~found], np.bincount(row[~found], minlength=rows)))
        join = lambda parts: pa.array(np.concatenate(parts)) if parts else pa.array([])
        return pa.StructArray.from_arrays([join(tokens), join(known), join(logs), _lists(rare)], ["tokens", "known", "logs", "rare"])

    rows = texts.restartable(docs.select(F.col(key).alias("key"), look_up(F.col(text)).alias("x")).select("key", "x.*"))
    rare = (rows.select("key", F.inline("rare")).join(counts.where(F.floor(16 * F.log2("count")) < least), "word").groupBy("key")
            .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more_logs")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return rows.drop("rare").join(rare, "key", "left").select(
        F.col("key").alias(key), F.col("tokens").alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), logs.alias("base_score"))
