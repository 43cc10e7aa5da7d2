"""Personal data in texts: fixed formats plus identifiers found by bootstrapped context patterns.

E-mail and IP addresses, card and phone numbers are matched by format.  They
then serve as seeds: the words in front of them become patterns, a graph of
patterns and the values they introduce is scored in turns, and patterns that
almost always introduce identifiers reveal further values whose own format says
nothing, such as an internal extension after "reach me on".  Long strings of
mixed letters and digits are seeds for secrets such as passwords and tokens;
as they may as well be harmless, they count as found only after such a pattern.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barflow.llm.texts import restartable

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always starts where a run of digits starts, so looking behind changes nothing but the time on long runs.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_KEY = re.compile(r"(?=(?:[A-Za-z]*[0-9]){4})(?=(?:[0-9]*[A-Za-z]){2})[A-Za-z0-9]{16,}")
_WORD = re.compile(r"[^\W\d_]+")
# What a pattern may introduce: an address, a number written in groups, or a code with digits in it.
_VALUE = re.compile(r"[^\s@\"'<>(),;]+@[^\s@\"'<>(),;]+|[+(]?[0-9][0-9 ().-]{3,}[0-9]|[A-Za-z0-9_-]*[0-9][A-Za-z0-9_-]{4,}")

SPAN = "struct<kind:string,start:int,end:int>"
_FOUND = f"struct<spans:array<{SPAN}>,mentions:array<struct<start:int,end:int,value:string,pattern:string,kind:string>>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def format_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every identifier with a known format, by kind and start; ends are exclusive."""
    spans = []
    at, free = text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        before = text[free:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        if domain and local:
            spans.append(("email", at - local, domain.end()))
        free = domain.end() if domain and local else at + 1
        at = text.find("@", free)
    if not _DIGIT.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGIT.findall(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def mentions(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, str, str, str | None]]:
    """Values that a context may identify: (start, end, value, pattern, kind of the seed or None).

    The pattern is the last two words in front, in lower case and however far
    away; a word is a run of letters outside of identifiers.
    """
    if not spans and not _DIGIT.search(text) and "@" not in text:
        return []
    found, taken = [(start, end, kind) for kind, start, end in spans], sorted((s, e) for _, s, e in spans)
    k = 0
    for m in _VALUE.finditer(text):
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            found.append((*m.span(), SECRET if _KEY.fullmatch(m[0]) else None))
    rows, words = [], _WORD.finditer(text)
    before, last, word = None, None, next(words, None)
    passed = 0
    for start, end, kind in sorted(found, key=lambda x: x[0]):
        while word and word.end() <= start:
            if word.start() >= passed:
                before, last = last, word
            word = next(words, None)
        passed = end
        if before:
            rows.append((start, end, text[start:end], f"{before[0]} {last[0]}".lower(), kind))
    return rows


def _find(column: pa.Array) -> pa.Array:
    """Identifiers by format and all mentions of each text, as ``_FOUND``."""
    spans, more = [], []
    for text in column.to_pylist():
        own = format_spans(text or "")
        spans.append([dict(kind=k, start=s, end=e) for k, s, e in own])
        more.append([dict(start=s, end=e, value=v, pattern=p, kind=k) for s, e, v, p, k in mentions(text or "", own)])
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    mention = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("pattern", pa.string()), ("kind", pa.string())])
    return pa.StructArray.from_arrays([pa.array(spans, pa.list_(span)), pa.array(more, pa.list_(mention))], ["spans", "mentions"])


def score_patterns(seen: DataFrame, turns: int = 4, least_seeds: int = 5, least_confidence: float = 0.8) -> DataFrame:
    """Rows (pattern, confidence, kind) of the patterns that introduce identifiers, scored in turns with their values.

    Identifiers by format are the first seeds, with a score of 1.  A pattern
    with ``least_seeds`` different seeds is judged: its confidence is the mean
    score of its distinct values, with one unknown value added, and its kind
    the commonest of its seeds.  Any other value scores the mean confidence of
    its judged patterns; from ``least_confidence`` on it is a seed like the
    others in the next turn, so patterns that no identifier by format follows are found as well.
    """
    graph = restartable(seen.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    values = graph.where("kind is not null").groupBy("value").agg(F.lit(1.0).alias("score"), F.max("kind").alias("seed"))
    for turn in range(turns):
        patterns = (graph.select("pattern", "value").join(values, "value", "left").groupBy("pattern")
                    .agg((F.sum(F.coalesce("score", F.lit(0.0))) / (F.count("*") + 1)).alias("confidence"), F.count("seed").alias("seeds"), F.mode("seed").alias("seed"))
                    .where(F.col("seeds") >= least_seeds))
        if turn < turns - 1:
            own, mean = F.max("kind"), F.avg("confidence")
            known = own.isNotNull() | (mean >= least_confidence)
            values = (graph.join(patterns, "pattern", "left").groupBy("value")
                      .agg(F.when(known, 1.0).otherwise(mean).alias("score"), F.when(known, F.coalesce(own, F.max_by("seed", "confidence"))).alias("seed"))
                      .where("score is not null"))
    return patterns.where(F.col("confidence") >= least_confidence).select("pattern", "confidence", F.col("seed").alias("kind"))


def identifiers(docs: DataFrame, key: str = "doc_id", text: str = "text", least_confidence: float = 0.8) -> DataFrame:
    """Rows (key, spans, added): identifiers by format, and those that only their context shows.

    Positions count characters.  A null or empty text has none.  Added spans
    carry the kind that their pattern usually introduces, or ``secret`` if they
    look like one, and never overlap the others.  Rows with the same key keep their own spans by format and share
    the added ones.
    """
    rows = restartable(docs.select(F.col(key).alias("key"), F.arrow_udf(_find, _FOUND)(F.col(text)).alias("found")).select("key", "found.*"))
    # The last word alone is a pattern as well, such as "password".
    seen = rows.select("key", F.inline("mentions")).withColumn("pattern", F.explode(F.array("pattern", F.substring_index("pattern", " ", -1))))
    patterns = score_patterns(seen, least_confidence=least_confidence)
    added = (seen.where(F.col("kind").isNull() | (F.col("kind") == SECRET)).withColumnRenamed("kind", "own").join(patterns, "pattern")
             .groupBy("key", "start", "end").agg(F.coalesce(F.max("own"), F.max_by("kind", F.struct("confidence", "kind"))).alias("kind")).groupBy("key")
             .agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("added")))
    none = F.array().cast(f"array<{SPAN}>")
    return rows.join(added, "key", "left").select(F.col("key").alias(key), "spans", F.coalesce("added", none).alias("added"))


def masked(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind in angle brackets; null texts stay null."""
    @F.arrow_udf("string")
    def mask(column: pa.Array, added: pa.Array) -> pa.Array:
        result = []
        for value, more in zip(column.to_pylist(), added.to_pylist()):
            spans = sorted((s, -e, k) for k, s, e in format_spans(value or "") + [(x["kind"], x["start"], x["end"]) for x in more or []])
            parts, at = [], 0
            for start, end, kind in spans:
                if start >= at:
                    parts += [value[at:start], f"<{kind}>"]
                at = max(at, -end)
            result.append(value if not spans else "".join(parts) + value[at:])
        return pa.array(result, pa.string())

    # Only the few documents with added spans take part in the join's small side.
    added = (identifiers(docs, key, text).where(F.size("added") > 0)
             .groupBy(F.col(key).alias("_key")).agg(F.first("added").alias("_added")))
    joined = docs.join(added, docs[key] == added["_key"], "left")
    return joined.withColumn(text, mask(F.col(text), F.col("_added"))).select(*docs.columns)
