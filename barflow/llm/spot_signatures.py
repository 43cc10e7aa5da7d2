"""Document fingerprints from spot signatures: short chains of content words that follow very common words.

Headers, menus and lists hold few articles and conjunctions, so the chains
come from running prose and survive a change of frame.  Two fingerprints are
compared by the Jaccard similarity of their chains.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from barflow.llm import texts
from barflow.llm.shingle_join import similar_groups

# Very common words of English, German, French and Spanish, after which a chain starts.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de des du elle en est et la le les par pas pour que qui sur un une "
    "como con del el es las los no para por se su una y"
).split()
CHAIN = 2
# Notes and lists may hold none of them, so in every text one of so many other words, chosen by its hash, starts a chain too.
CHOSEN = 3

# Letters in lower case; signs end a word.
_PLAIN = texts.LOWER.copy()
_PLAIN[[*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0x20


def _anchor_hashes() -> np.ndarray:
    data = [np.frombuffer(word.encode(), np.uint8) for word in sorted(set(ANCHORS))]
    ends = np.cumsum([len(x) for x in data])
    return np.sort(texts.hashes(np.concatenate(data), ends - [len(x) for x in data], ends))


def signatures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed chains of each text, sorted, and the offsets of the texts.

    A text without any chain has its whole word sequence as its only signature;
    a text without words has none.
    """
    data = _PLAIN[data]
    rows = len(offsets) - 1
    starts, ends, row = texts.words(data, offsets)
    word = texts.hashes(data, starts, ends)
    anchors = _anchor_hashes()
    common = anchors[np.minimum(np.searchsorted(anchors, word), len(anchors) - 1)] == word
    content = np.flatnonzero(~common)
    at = np.flatnonzero(common | (word % np.uint64(CHOSEN) == 0))
    first = np.searchsorted(content, at, "right")
    there = first + CHAIN <= len(content)
    at, first = at[there], first[there]
    there = row[content[first + CHAIN - 1]] == row[at] if len(at) else np.zeros(0, bool)
    at, first = at[there], first[there]
    chain, owner = word[at], row[at]
    for k in range(CHAIN):
        chain = texts.mix(chain * np.uint64(3) + word[content[first + k]])
    place = np.arange(len(word)) - np.searchsorted(row, row)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(texts.mix(word + place.astype(np.uint64)))])
    cuts = np.searchsorted(row, np.arange(rows + 1))
    bare = np.flatnonzero((np.bincount(owner, minlength=rows) == 0) & (cuts[1:] > cuts[:-1]))
    chain = np.concatenate([chain, texts.mix(sums[cuts[bare + 1]] - sums[cuts[bare]])]) >> np.uint64(32)
    owner = np.concatenate([owner, bare])
    both = np.unique((owner.astype(np.uint64) << np.uint64(32)) | chain)
    owner = (both >> np.uint64(32)).astype(np.int64)
    return both & np.uint64(0xFFFFFFFF), np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))])


def written(values: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Fingerprints as text: eight hexadecimal digits for each signature, in order."""
    digits = values.astype(">u4").tobytes().hex()
    return [digits[8 * a : 8 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def likeness(a: str, b: str, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints, 1 if both are empty; 0 without a count if sizes alone keep it below ``least``."""
    if a == b:
        return 1.0
    small, large = sorted((len(a), len(b)))
    if small < least * large or not small:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(k), ">u4") for k in (a, b))
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / (len(x) + len(y) - shared)


def fingerprint(text: str | Column) -> Column:
    """Fingerprint of a whole text as a string; null and empty texts have an empty one."""
    @F.arrow_udf("string")
    def sign(column: pa.Array) -> pa.Array:
        return pa.array([x for start, stop in texts.slices(column) for x in written(*signatures(*texts.utf8(column[start:stop])))], pa.string())

    return sign(F.col(text) if isinstance(text, str) else text)


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Rows (key, n_shingles, component_id): groups of documents with fingerprints at least that similar.

    Fingerprints meet only within ranges of set size, and the search stops
    early where too few signatures can still agree.
    """
    return similar_groups(docs, key, text, percent=percent, of_text=signatures)
