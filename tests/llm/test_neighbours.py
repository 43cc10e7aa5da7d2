"""Texts paired with the one after them, in descending order of their keys."""

import pytest

from barflow.llm import neighbours

ROWS = [(1, "a", 0), (2, None, 0), (2, "b", 0), (None, "z", 0), (9, "c", 0)]


def joined(run):
    return [{"both": f"{a}>{b}"} for a, b in zip(run, run[1:])]


@pytest.mark.parametrize("rows, pairs", [([], []), (ROWS[:1], ["a>a"]), (ROWS, ["z>c", "a>z", "b>a"])])
def test_every_text_meets_the_next_one(spark, rows, pairs):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, range int")
    found = [r.both for r in neighbours.with_following(docs, "doc_id", "text", joined, "both string").collect()]
    assert len(found) == len(rows) and set(pairs) <= set(found)
    assert sorted(x.split(">")[0] for x in found) == sorted(x.split(">")[1] for x in found)
