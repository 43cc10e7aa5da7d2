"""Ranked search against scores computed one by one.  The texts are made up for these tests."""

import math
import re
from collections import Counter

import numpy as np

from barflow.llm import ranked_search


def plain(docs, queries, top):
    """(item, rank, key, score) of the best documents, every document scored for every query."""
    terms = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    bags = [(key, Counter(terms(text))) for key, text in docs]
    bags = [(key, bag) for key, bag in bags if bag]
    n, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(term for _, bag in bags for term in bag)
    rows = []
    for item, text in set(queries):
        found = []
        for key, bag in bags:
            norm = 100 - 75 + (75 * sum(bag.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * bag[t]) // (1000 * bag[t] + 8 * norm)) for t in terms(text) if bag[t])
            if score > 0:
                found.append((-score, key is None, key, score))
        rows += [(item, rank, key, score) for rank, (_, _, key, score) in enumerate(sorted(found)[:top], 1)]
    return rows


def test_ranks_equal_plain_scores(spark, monkeypatch):
    chance = np.random.default_rng(3)
    words = [f"w{k}" for k in range(400)] + ["Ünï", "漢字", "A1"]
    text = lambda size: " ".join(chance.choice(words, size, p=(p := 1 / np.arange(1, len(words) + 1)) / p.sum()))
    docs = [(int(k), text(int(chance.integers(1, 120)))) for k in chance.permutation(3000)]
    docs += [(5000 + k, docs[7][1]) for k in range(40)] + [(None, docs[7][1]), (3, docs[7][1].upper()), (6000, None), (6001, ""), (6002, "-- !"), (6003, text(30000))]
    queries = [(k, text(25)) for k in range(30)] + [(50, docs[7][1]), (50, docs[7][1]), (50, "w1 w1 w2"), (51, None), (52, "?"), (None, "ünï Ünï A1"), (53, "nowhere")]
    rows = spark.createDataFrame([(k, t, 1.5, "x") for k, t in docs], "doc_id bigint, text string, score double, item string").repartition(5)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    order = lambda r: tuple((x is None, x) for x in r)
    expected = sorted(plain(docs, queries, 10), key=order)
    assert sorted(map(tuple, ranked_search.ranked(rows, asked).collect()), key=order) == expected
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 1500)  # several blocks of queries
    assert sorted(map(tuple, ranked_search.ranked(rows, asked).collect()), key=order) == expected
    assert ranked_search.ranked(rows.where("false"), asked).isEmpty() and ranked_search.ranked(rows, asked.where("false")).isEmpty()
