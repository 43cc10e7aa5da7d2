"""Aligned tokens against a plain merge of both tokenizers' own output.  The texts are made up for these tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from barflow.llm import alignment

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
A, B = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
PROSE = "The old town's houses weren't built in 1874, they say; see (12) and \"more\".\n\n  A new line "
TEXTS = [None, "", " ", "a", PROSE, PROSE, PROSE * 300, "ción — Straße…　漢字 🙂🙂", "a▁b", "<|endoftext|></s>", "it 's\t\tthere \r\n", "x" * 5000, "!!!" * 50]


def plain(texts):
    """Both token lists of each text and the pairs of places that end at the same byte."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    for text in texts:
        if not text or "▁" in text:
            yield [], [], []
            continue
        left, right = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        ends = lambda sizes: np.cumsum(list(sizes)).tolist()
        x = ends(len(t) for t in left.tokens)
        y = ends(1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in right)
        assert x[-1] == y[-1] == len(text.encode()) + 1
        place = {end: j for j, end in enumerate(y)}
        yield left.ids, right, [(i, place[end]) for i, end in enumerate(x) if end in place]


@pytest.mark.parametrize("common", [0, 40, 10_000])
def test_statistics_equal_a_plain_merge(spark, common):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, PROSE), (4, "a")], "doc_id bigint, text string")
    rows = [r.asDict() for r in alignment.link_statistics(docs, A, B, common=common).collect()]
    every = TEXTS + [PROSE, "a"]
    keys, aligned = [*range(len(TEXTS)), None, 4], list(plain(every))
    counts = Counter((a[i], b[j]) for a, b, links in aligned for i, j in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = []
    for key, (a, b, links) in zip(keys, aligned):
        groups, before = [], (0, 0)
        for i, j in links:
            groups.append(",".join(map(str, a[before[0] : i + 1])) + "|" + ",".join(map(str, b[before[1] : j + 1])))
            before = (i + 1, j + 1)
        of = [(counts[a[i], b[j]], highest[b[j]]) for i, j in links]
        expected.append({"doc_id": key, "n_a": len(a), "n_b": len(b), "n_groups": len(groups), "n_links": len(links), "n_best": sum(n == most for n, most in of),
                         "count_sum": sum(n for n, _ in of), "groups_sha256": hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""})
    order = lambda r: (r["doc_id"] is None, r["doc_id"], r["n_a"])
    assert sorted(rows, key=order) == sorted(expected, key=order)


def test_long_texts_are_entered_at_several_places():
    chance = np.random.default_rng(1)
    a_ends, b_ends, a_first, b_first, end = [], [], [0], [0], 0
    for size in (1, 2, 3000, 0, 40, 2000):
        cuts = [np.unique(np.append(chance.integers(1, size, size // 2), size)) if size > 1 else np.arange(1, size + 1) for _ in range(2)]
        a_ends.append(end + cuts[0])
        b_ends.append(end + cuts[1])
        a_first.append(a_first[-1] + len(cuts[0]))
        b_first.append(b_first[-1] + len(cuts[1]))
        end += size
    a_ends, b_ends = np.concatenate(a_ends), np.concatenate(b_ends)
    for stride in (1, 7, 100_000):
        i, j = alignment.lockstep(a_ends, np.array(a_first), b_ends, np.array(b_first), stride)
        assert a_ends[i].tolist() == b_ends[j].tolist() == np.intersect1d(a_ends, b_ends).tolist()


def test_no_documents(spark):
    assert alignment.link_statistics(spark.createDataFrame([], "doc_id bigint, text string, pairs string"), A, B).isEmpty()
