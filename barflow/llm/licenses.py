"""Licences of files: full texts and notices matched to templates, and inherited from the nearest directory above.

The passage of a text most like a full licence text is compared with it by the
cosine of their TF-IDF weights.  Without such a passage, the few words around
each mention of a licence are compared with its usual notices in the same way.
A file without either takes the licence of the closest directory on its path
that holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from math import log
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from barflow.llm.texts import restartable

# Identifier of each licence and the words by which notices name it.
NOTICES = {
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache license", "apache 2.0 license", "licensed under apache 2.0"],
    "MIT": ["mit license", "mit licensed", "licensed under mit"],
    "ISC": ["isc license", "isc licensed"],
    "BSD-3-Clause": ["bsd 3-clause license", "3-clause bsd license", "new bsd license", "bsd license", "bsd-style license"],
    "BSD-2-Clause": ["bsd 2-clause license", "2-clause bsd license", "simplified bsd license"],
    "MPL-2.0": ["mozilla public license version 2.0", "mozilla public license v. 2.0", "mozilla public license 2.0"],
    "MPL-1.1": ["mozilla public license version 1.1"],
    "CC0-1.0": ["licensed under cc0 1.0", "licensed under cc0"],
    "CC-BY-4.0": ["licensed under cc by 4.0", "creative commons attribution 4.0 international license"],
    "CC-BY-SA-4.0": ["licensed under cc by-sa 4.0", "creative commons attribution-sharealike 4.0 international license"],
    "CC-BY-NC-4.0": ["licensed under cc by-nc 4.0", "creative commons attribution-noncommercial 4.0 international license"],
}
for _name, _words, _short, _versions in [("GPL", "gnu general public license", "gpl", "23"), ("AGPL", "gnu affero general public license", "agpl", "3"),
                                         ("LGPL", "gnu lesser general public license", "lgpl", ["2.1", "3"])]:
    for _v in _versions:
        NOTICES[f"{_name}-{_v if '.' in _v else _v + '.0'}"] = [
            f"{_words} version {_v}", f"{_words} v{_v}", f"version {_v} of the {_words}", f"licensed under the {_short} version {_v}",
            f"licensed under {_short}v{_v}", f"{_short}v{_v} license", f"{_words} as published by the free software foundation either version {_v}",
            f"{_words} as published by the free software foundation version {_v}",
            f"{_words} {_short} version {_v}"]
    # Without a version the oldest is meant, which allows every later one.
    NOTICES[f"{_name}-{_versions[0] if '.' in _versions[0] else _versions[0] + '.0'}"].append(_words)
for _name, _lines in NOTICES.items():
    _lines += [f"spdx-license-identifier {_name}{end}" for end in (["", "-only", "-or-later"] if "GPL" in _name else [""])]

TEXTS_DIR = Path(__file__).with_name("license_texts")
_MENTION = re.compile(r"licen[cs]e|copyright|spdx", re.IGNORECASE)
_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
NOTHING, UNKNOWN = 0, 1  # word numbers: beyond the ends of a text, and in no template


@cache
def full_texts() -> list[tuple[str, str]]:
    """Identifier and words of each full licence text, short ones without title and owner.

    Two licences are made from the one they are worded after; that is near enough to tell them apart.
    """
    found = {path.stem: path.read_text() for path in sorted(TEXTS_DIR.glob("*.txt"))}
    affero = re.sub(r"(?i)gnu\s+general", "GNU Affero General", found["GPL-3.0"]).replace("Use with the GNU Affero General", "Remote Network Interaction; Use with the GNU General")
    found["AGPL-3.0"] = affero + """ if you modify the Program, your modified version must prominently offer all users interacting with it
        remotely through a computer network an opportunity to receive the Corresponding Source from a network server at no charge"""
    found["CC-BY-NC-4.0"] = (re.sub(r"Attribution\s+4\.0", "Attribution-NonCommercial 4.0", found["CC-BY-4.0"])
                             .replace("reproduce and Share", "reproduce and Share for NonCommercial purposes only")
                             .replace("produce, reproduce, and Share Adapted Material", "produce, reproduce, and Share Adapted Material for NonCommercial purposes only")
                             + " NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation")
    return sorted(found.items())


class Templates:
    """Weighted words of texts whose licence is known."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.names = [name for name, _ in texts]
        words = [_WORD.findall(text.lower()) for _, text in texts]
        spread = Counter(word for found in words for word in set(found))
        self.number = {word: k for k, word in enumerate(spread, 2)}
        self.rarity = np.array([0, log(1 + len(texts)), *(log((1 + len(texts)) / n) for n in spread.values())])
        self.sizes = [len(found) for found in words]
        self.mentions = [np.array([k for k, word in enumerate(found) if _MENTION.search(word)]) for found in words]
        vectors = np.stack([np.bincount(self.numbers(found), minlength=len(self.rarity)) for found in words]) * self.rarity
        # What one occurrence of a word adds to the product with each template.
        self.gains = vectors / np.sqrt((vectors**2).sum(1, keepdims=True)) * self.rarity

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.array([self.number.get(word, UNKNOWN) for word in words], np.int64)

    def best_passage(self, words: list[str]) -> tuple[float, str]:
        """Cosine and licence of the template that some passage of its own length is most like."""
        numbers, best = self.numbers(words), (0.0, "")
        for name, size, gain in zip(self.names, self.sizes, self.gains):
            sums = np.concatenate([[0], np.cumsum(gain[numbers])])
            size = min(size, len(numbers))
            products = sums[size:] - sums[: len(sums) - size]
            start = int(products.argmax())
            counts = np.bincount(numbers[start : start + size], minlength=len(self.rarity))
            length = ((counts * self.rarity)[2:] ** 2).sum() + counts[UNKNOWN] * self.rarity[UNKNOWN] ** 2
            best = max(best, (float(products[start] / np.sqrt(length)), name))
        return best

    def best_mention(self, words: list[str]) -> tuple[float, str]:
        """Cosine and licence of the template most like the words around a mention of a licence."""
        most = max(self.sizes)
        numbers = np.pad(self.numbers(words), most)
        mentions = np.array([k for k, word in enumerate(words) if _MENTION.search(word)], np.int64) + most
        around = np.unique(numbers[mentions[:, None] + np.arange(-most, most)], axis=0)
        best = (0.0, "")
        for name, size, own, gain in sorted(zip(self.names, self.sizes, self.mentions, self.gains), key=lambda x: (-x[1], x[0]), reverse=True):
            for place in own:
                near = around[:, most - place : most - place + size]
                weight = self.rarity[near] ** 2
                same = (near[:, :, None] == near[:, None, :]) & ((near != UNKNOWN)[:, :, None] | np.eye(size, dtype=bool))
                length = np.sqrt((same * weight[:, :, None]).sum((1, 2)))
                score = float((gain[near].sum(1) / np.maximum(length, 1e-9)).max(initial=0))
                if score >= best[0] - 1e-9:  # of equally near notices the longest, then the first by name
                    best = (score, name)
        return best


def own_license(text: str | None, whole: Templates, notices: Templates, least: float, least_whole: float) -> tuple[float, str | None]:
    """Score and licence of a text by itself; a full licence text counts before the notices that it quotes."""
    if not text or not _MENTION.search(text):
        return 0.0, None
    words = _WORD.findall(text.lower())
    found = whole.best_passage(words)
    if found[0] < least_whole:
        found = notices.best_mention(words)
        if found[0] < least:
            return 0.0, None
    return min(found[0], 1.0), found[1]


def file_licenses(files: DataFrame, path: str = "path", text: str = "text", least: float = 0.6, least_whole: float = 0.8) -> DataFrame:
    """Rows (path, license, score, inherited_from): each file's own licence, or that of the nearest directory above.

    A null or empty text has no notice of its own.  Without a notice or a
    licensed directory above, ``license`` is null.  Of several licence files in
    a directory the likeliest counts.
    """
    whole = Templates(full_texts())
    notices = Templates([(name, line) for name, lines in NOTICES.items() for line in lines])

    def read(column: pa.Array) -> pa.Array:
        found = [own_license(value, whole, notices, least, least_whole) for value in column.to_pylist()]
        return pa.array([{"license": name, "score": score} for score, name in found], pa.struct([("license", pa.string()), ("score", pa.float64())]))

    found = F.arrow_udf(read, "struct<license:string,score:double>").asNondeterministic()(F.col(text))
    folder = F.regexp_replace("path", "[^/]*$", "")
    rows = restartable(files.select(F.col(path).alias("path"), found.alias("found")).select("path", folder.alias("folder"), "found.*"))
    licensed = (rows.where(F.col("path").rlike(LICENCE_FILE) & F.col("license").isNotNull()).groupBy(F.col("folder").alias("above"))
                .agg(F.max(F.struct("score", "license")).alias("of_folder")))
    # Directories are few beside their files, so the nearest licence is looked up once for each.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.concat(F.array_join(F.slice(steps, 1, n - 1), "/"), F.when(n > 1, "/").otherwise("")))
    folders = rows.where("license is null").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(licensed, "above").groupBy("folder").agg(F.max(F.struct(F.length("above"), "above", "of_folder")).alias("near"))
    return rows.join(nearest, "folder", "left").select(
        F.col("path").alias(path), F.coalesce("license", "near.of_folder.license").alias("license"),
        F.when(F.col("license").isNotNull(), F.col("score")).otherwise(F.coalesce("near.of_folder.score", F.lit(0.0))).alias("score"),
        F.when(F.col("license").isNull(), F.col("near.above")).alias("inherited_from"))
