"""Removed passages against a plain count of all strings.  The texts are made up for these tests."""

from collections import defaultdict

import numpy as np
import pytest

from barflow.llm import repeated_passages


def plain(docs, length, keep_first):
    """Bytes kept of each row, every string of every text looked up."""
    places = defaultdict(list)
    data = [(key, (text or "").encode()) for key, text in docs]
    for row, (key, text) in enumerate(data):
        for at in range(len(text) - length + 1):
            places[text[at : at + length]].append((key is not None, key, row, at))
    gone = [np.zeros(len(text), bool) for _, text in data]
    for found in places.values():
        for _, _, row, at in sorted(found)[1:] if keep_first else found if len(found) > 1 else []:
            gone[row][at : at + length] = True
    return [(key, len(text), bytes(np.frombuffer(text, np.uint8)[~g]), int((g & ~np.append(False, g[:-1])).sum())) for (key, text), g in zip(data, gone)]


@pytest.mark.parametrize("array_bytes", [100, 3000, repeated_passages.ARRAY_BYTES])
@pytest.mark.parametrize("keep_first", [True, False])
def test_removed_bytes_equal_a_plain_count(spark, monkeypatch, keep_first, array_bytes):
    chance = np.random.default_rng(4)
    text = lambda size, letters="abcdefgh éü": "".join(chance.choice(list(letters), size))
    shared = [text(size) for size in (30, 47, 48, 49, 70, 200, 400)]
    docs = []
    for k in range(120):
        parts = [text(int(chance.integers(0, 90)))]
        for _ in range(int(chance.integers(0, 4))):
            parts += [shared[int(chance.integers(len(shared)))], text(int(chance.integers(0, 60)))]
        docs.append((k, "".join(parts)))
    near = docs[5][1] * 3
    docs += [(200, None), (201, ""), (202, "a" * 700), (203, "ab" * 200), (204, near), (205, near[:100] + "x" + near[100:]), (None, docs[7][1]), (8, text(300)), (8, shared[6])]
    rows = spark.createDataFrame([(*d, 1.5, "x") for d in docs], "doc_id bigint, text string, start double, spans string").repartition(4)
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", 256)
    monkeypatch.setattr(repeated_passages.texts, "SLICE_BYTES", 2000)
    found = [(r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in repeated_passages.without_repeats(rows, length=48, keep_first=keep_first, array_bytes=array_bytes).collect()]
    order = lambda r: (r[0] is not None, r[0], r[1:])
    assert sorted(found, key=order) == sorted(plain(docs, 48, keep_first), key=order)


def test_equal_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "word " * 60)] * 3 + [(2, "other " * 3)], "doc_id bigint, text string")
    found = lambda keep: sorted((r.doc_id, len(r.kept)) for r in repeated_passages.without_repeats(rows, keep_first=keep).collect())
    assert found(False) == [(1, 0)] * 3 + [(2, 18)] and found(True) == [(1, 5)] * 3 + [(2, 18)]
    assert repeated_passages.without_repeats(rows.where("false")).isEmpty()


def test_longest_previous_factors_of_a_word():
    data = np.frombuffer(b"abaabababbabbb", np.uint8)
    order, common = repeated_passages.suffix_order(np.concatenate([data, np.arange(200, 240, dtype=np.uint8)]), np.arange(len(data)), 24)
    found = dict(zip(order.tolist(), repeated_passages.longest_previous(order, common).tolist()))
    longest = [max([n for j in range(i) for n in range(15) if data[j : j + n].tobytes() == data[i : i + n].tobytes() and i + n <= len(data)], default=0) for i in range(len(data))]
    assert [found[i] for i in range(len(data))] == longest
