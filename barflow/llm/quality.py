"""Document quality with a generalised additive model and pairwise interactions.

A text is described by a few shares and ratios (symbols, capitals, repeated
words, word lengths ...).  The model adds one lookup table per feature and one
small table per chosen pair of features, all learned by boosting shallow trees
in turn, so that scoring a document is a handful of table reads and additions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from barflow.llm import texts

FEATURES = (
    "log_bytes", "letters", "digits", "capitals", "symbols", "line_breaks", "word_length", "word_length_spread",
    "distinct_words", "distinct_pairs", "doubled_words", "commonest_word", "words_ending_in_symbol", "words_without_letter",
)

_letter = np.zeros(256, bool)
_letter[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_digit = np.zeros(256, bool)
_digit[48:58] = True
_capital = np.zeros(256, bool)
_capital[65:91] = True
_symbol = ~(_letter | _digit | texts.SPACES)


def _distinct(row: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in each row, and how often the commonest one occurs."""
    both = np.sort((row.astype(np.uint64) << np.uint64(40)) | (value >> np.uint64(24)))
    heads = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, int)
    owner = (both[heads] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(rows)
    np.maximum.at(most, owner, np.diff(np.append(heads, len(both))))
    return np.bincount(owner, minlength=rows), most


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares of an empty text are 0."""
    rows = len(offsets) - 1
    size = np.diff(offsets)

    def count(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets])

    starts, ends, row = texts.words(data, offsets)
    word = texts.hashes(texts.LOWER[data], starts, ends)
    n = np.bincount(row, minlength=rows)
    length = (ends - starts).astype(float)
    mean = np.bincount(row, length, rows) / np.maximum(n, 1)
    square = np.bincount(row, length**2, rows) / np.maximum(n, 1)
    same = row[1:] == row[:-1]
    distinct, most = _distinct(row, word, rows)
    pairs, _ = _distinct(row[1:][same], texts.mix(word[1:][same] * np.uint64(3) + word[:-1][same]), rows)
    letters = np.concatenate([[0], np.cumsum(_letter[data])])
    letter_count = count(_letter)
    per_byte, per_word = np.maximum(size, 1), np.maximum(n, 1)
    return np.stack([
        np.log1p(size), letter_count / per_byte, count(_digit) / per_byte, count(_capital) / np.maximum(letter_count, 1),
        count(_symbol) / per_byte, (np.diff(np.concatenate([[0], np.cumsum(data == 10)])[offsets])) / per_word,
        mean, np.sqrt(np.maximum(square - mean**2, 0)), distinct / per_word, pairs / np.maximum(n - 1, 1),
        np.bincount(row[1:][same & (word[1:] == word[:-1])], minlength=rows) / per_word, most / per_word,
        np.bincount(row[_symbol[data[ends - 1]]], minlength=rows) / per_word,
        np.bincount(row[letters[ends] == letters[starts]], minlength=rows) / per_word,
    ], 1)


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]  # upper bounds of each feature's bins
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]  # over coarse bins of the two features

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(e, x[:, k]) for k, e in enumerate(self.edges)]
        total = np.full(len(x), self.base)
        for b, table in zip(bins, self.tables):
            total += table[b]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[bins[a] // COARSE, bins[b] // COARSE]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -30, 30)))


BINS, COARSE = 32, 4


def _tree(g: np.ndarray, h: np.ndarray, depth: int, penalty: float) -> np.ndarray:
    """Leaf values, per bin, of the best tree of ``depth`` levels on one binned feature."""
    gs, hs = np.cumsum(g), np.cumsum(h)
    leaf = np.full(len(g), gs[-1] / (hs[-1] + penalty))
    if depth == 0 or len(g) < 2:
        return leaf
    gain = gs[:-1] ** 2 / (hs[:-1] + penalty) + (gs[-1] - gs[:-1]) ** 2 / (hs[-1] - hs[:-1] + penalty)
    cut = int(gain.argmax()) + 1
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1, penalty), _tree(g[cut:], h[cut:], depth - 1, penalty)])


def _quadrants(g: np.ndarray, h: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Values of the best tree that cuts each of two features once, and its gain."""
    gs, hs = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def parts(s: np.ndarray) -> np.ndarray:
        low, left, top = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        return np.stack([low, left - low, top - low, s[-1, -1] - left - top + low])

    a, b = parts(gs), parts(hs)
    gain = (a**2 / (b + penalty)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = a[:, i, j] / (b[:, i, j] + penalty)
    table = np.empty_like(g)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = value
    return table, float(gain[i, j])


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_count: int = 8, rate: float = 0.1, penalty: float = 5.0) -> AdditiveModel:
    """Boost one shallow tree per feature in turn, then per chosen pair on what the features leave over."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), [], [], [], [])
    for k in range(x.shape[1]):
        model.edges.append(np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0))
        model.tables.append(np.zeros(BINS))
    if not len(x):
        return model
    bins = [np.searchsorted(e, x[:, k]) for k, e in enumerate(model.edges)]
    total = np.full(len(x), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for b, table in zip(bins, model.tables):
            g, h = slopes()
            step = rate * _tree(np.bincount(b, g, BINS), np.bincount(b, h, BINS), 2, penalty)
            table += step
            total += step[b]
    side = BINS // COARSE
    cells = {(i, j): bins[i] // COARSE * side + bins[j] // COARSE for i in range(len(bins)) for j in range(i)}

    def pair_tree(cell: np.ndarray) -> tuple[np.ndarray, float]:
        g, h = slopes()
        return _quadrants(np.bincount(cell, g, side**2).reshape(side, side), np.bincount(cell, h, side**2).reshape(side, side), penalty)

    model.pairs = sorted(cells, key=lambda k: -pair_tree(cells[k])[1])[:pair_count]
    model.pair_tables = [np.zeros((side, side)) for _ in model.pairs]
    for _ in range(rounds // 2):
        for pair, table in zip(model.pairs, model.pair_tables):
            step = rate * pair_tree(cells[pair])[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def described(text: str | Column) -> Column:
    """Array column of ``FEATURES``; a null text counts as empty."""
    @F.arrow_udf("array<double>")
    def describe(column: pa.Array) -> pa.Array:
        rows = [features(*texts.utf8(column[start:stop])) for start, stop in texts.slices(column)]
        flat = np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))
        return pa.ListArray.from_arrays(np.arange(0, flat.size + 1, len(FEATURES), dtype=np.int32), pa.array(flat.ravel()))

    return describe(F.col(text) if isinstance(text, str) else text)


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          max_rows: int = 20_000, **options) -> AdditiveModel:
    """Fit on about ``max_rows`` labelled documents; ``labels`` must hold training rows only.

    Rows are sampled by the hash of their key on both sides, before any text is
    read or joined.  Only features and labels reach the driver.
    """
    labels = labels.where(F.col(label).isNotNull()).select(key, F.col(label).cast("double").alias("_label"))
    share = min(1.0, max_rows / max(1, labels.count()))
    sampled = F.pmod(F.xxhash64(F.lit("quality"), F.col(key)), F.lit(1_000_003)) < int(share * 1_000_003) + 1
    rows = (docs.where(sampled).select(key, described(text).alias("_features"))
            .join(labels.where(sampled), key).select(key, "_features", "_label").toPandas().sort_values(key))
    x = np.stack(rows["_features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit(x, rows["_label"].to_numpy(float), **options)


def quality(model: AdditiveModel, text: str | Column) -> Column:
    """Probability, from 0 to 1, that a text is a good one; null and empty texts are scored as empty."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.probability(features(*texts.utf8(column[start:stop]))) for start, stop in texts.slices(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    # Not deterministic in Spark's terms, so that a later filter does not score twice.
    return score.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
