"""Every operator on a few awkward documents, against plain versions of the same rules.

The texts, addresses and numbers are made up for these tests.
"""

import functools
import math
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barflow.llm import (byte_bpe, components, context_tree, identifiers, language, licenses, packing, quality,
                         shingle_join, spot_signatures, texts, vector_links, word_counts)

PROSE = "the cat sat on the mat and the dog lay by the door of a house in the old town " * 4
TEXTS = [None, "", " \n ", "one", "123 !!", PROSE, PROSE, PROSE + "today", "Ünï 漢字 🙂 " * 30, "word " * 20000]
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def docs(spark):
    """Awkward texts beside columns whose names the operators use themselves."""
    rows = [(k, text, "en", 0.5, "x") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double, key string").cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def test_near_copies_match_brute_force(docs, nothing):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs, words=3, percent=90).collect()}
    for k, own in enumerate(sets):
        like = [j for j, other in enumerate(sets) if own and 100 * len(own & other) >= 90 * len(own | other)]
        assert found[k] == (len(own), min(like, default=k))
    assert shingle_join.similar_groups(nothing).isEmpty()


def test_near_copies_meet_though_others_share_each_of_their_segments(spark):
    chance = np.random.default_rng(5)
    words = np.array([f"w{k}" for k in range(4000)])
    value = np.array([texts.shingles(*texts.utf8(pa.array([word])), 1)[0][0] for word in words])
    segment = texts.mix(value + np.uint64(1)) % np.uint64(39)  # sets of 94 to 140 words have 39 segments
    name = lambda chosen: int(texts.mix(texts.mix(value[chosen]).sum(keepdims=True) + np.uint64(len(chosen))).view(np.int64)[0])
    while True:  # two near copies that come late in the order of sets
        copy = chance.permutation(4000)[:105]
        if min(name(copy), name(copy[:100])) > 0.6 * 2**63:
            break
    sets = [copy, copy[:100]]
    for k in range(39 * 8):
        own = copy[segment[copy] == k % 39]
        others = chance.permutation(np.flatnonzero(segment != k % 39))
        sets.append(np.concatenate([own, others[: 100 - len(own)]]))
    rows = [(k, " ".join(words[chosen])) for k, chosen in enumerate(sets)]
    found = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), words=1, percent=80)
    assert {r.doc_id: r.component_id for r in found.collect()} == {k: max(0, k - (k == 1)) for k in range(len(sets))}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(9)] + [(20, 21), (21, 20)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.connected(links, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(10), 0), 20: 20, 21: 20}


def test_identifiers_by_format_and_by_context(spark, docs, nothing):
    text = "write to a.b@mail.example.com or +1 (555) 010-9999 from 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 not 4111111111111112"
    assert [(k, text[a:b]) for k, a, b in identifiers.format_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    rows = [(k, f"you can reach me on +1 555 010 {1000 + k} any day") for k in range(30)] + [(30, "you can reach me on 77-4410 any day"), (31, "it cost 77-4411 then")]
    found = {r.doc_id: r.added for r in identifiers.identifiers(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [tuple(x) for x in found[30]] == [("phone", 20, 27)] and not found[31] and not found[0]
    masked = {r.doc_id: r.text for r in identifiers.masked(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert masked[30] == masked[0] == "you can reach me on <phone> any day"
    assert {r.doc_id: r.text for r in identifiers.masked(docs).collect()} == dict(enumerate(TEXTS))
    assert identifiers.identifiers(nothing).isEmpty()


def test_discovered_values_are_seeds_of_further_patterns(spark):
    """Codes follow phone numbers' pattern; a second pattern is shared with such codes only."""
    texts = [f"you can reach me on +1 555 010 {1000 + k} any day" for k in range(60)]
    texts += [f"you can reach me on 77-44{k} any day" for k in range(10, 20)] + [f"internal extension: 77-44{k}" for k in range(10, 20)]
    texts += ["internal" + " " * 300 + "extension 77-4499", "it cost 77-4498 then"]
    found = [r.added for r in identifiers.identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()]
    assert [[(x.kind, text[x.start : x.end]) for x in added] for text, added in zip(texts, found)][60:] == (
        [[("phone", f"77-44{k}")] for k in [*range(10, 20), *range(10, 20), 99]] + [[]])
    # Values that differ only far behind their start are different ones.
    long = [f"see also {'1' * 300}{k}" for k in range(4)]
    assert len({value for text in long for _, _, value, _, _ in identifiers.mentions(text, [])}) == 4


def test_secrets_are_found_after_words_that_introduce_them(spark):
    """Passwords and codes are made up."""
    texts = [f"{'abc'[k % 3]} password={k:02}f3a9c27d5e8b1460" for k in range(12)] + ["her password: horse77battery", "see 9f3a9c27d5e8b1460aa in the log"]
    found = [r.added for r in identifiers.identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()]
    assert [[(x.kind, text[x.start : x.end]) for x in added] for text, added in zip(texts, found)] == (
        [[("secret", text[11:])] for text in texts[:12]] + [[("secret", "horse77battery")], []])


def test_language_trains_on_whole_texts(spark):
    rows = [(k, f"{'x' * 5000}{k}", "en") for k in range(3)]
    sample = language.training_sample(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "text", "lang", "doc_id", 10)
    assert sorted(sample) == [("en", text.encode()) for _, text, _ in rows]


def test_language_learns_and_rejects_texts_without_letters(spark, docs, nothing):
    samples = [("en", b"the house of the old man by the river "), ("fr", "la maison près de la rivière où il était né ".encode())] * 20
    net = language.fit(samples, steps=80)
    found = {r.doc_id: r.x for r in docs.select("doc_id", language.language(net, "text").alias("x")).collect()}
    assert [found[k].lang for k in (0, 1, 2, 4, 5)] == ["und"] * 4 + ["en"]
    assert all(0 <= x.score <= 1 for x in found.values())
    assert language.train(nothing).languages == []


def test_quality_tables_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000], rounds=60)
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert np.isfinite(quality.fit(x[:0], y[:0]).probability(x)).all()


def test_quality_scores_every_text(spark, docs):
    labels = spark.createDataFrame([(k, k % 2) for k in range(8)], "doc_id bigint, quality int")
    scores = docs.select(quality.quality(quality.train(docs, labels), "text").alias("q")).collect()
    assert len(scores) == len(TEXTS) and all(0 <= r.q <= 1 for r in scores)


def test_byte_tokens_make_the_round_trip(docs):
    ranks = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    ids = docs.select("doc_id", byte_bpe.encoded("text", ranks).alias("ids"))
    for row in ids.select("doc_id", "ids", byte_bpe.decoded("ids", ranks).alias("back")).collect():
        assert bytes(row.back).decode() == (TEXTS[row.doc_id] or "")


def test_packed_pieces_cover_every_document(docs, nothing):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer, window, filled = Tokenizer.from_file(path), 256, {}
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in TEXTS]
    rows = packing.packed(docs, path, window=window).collect()
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids))
    for parts in filled.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert ends[-1] <= window and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
    assert packing.packed(nothing, path).isEmpty()


def test_workers_free_the_tokenizer_once_no_task_uses_it(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(64)], "doc_id bigint, text string").repartition(16)
    assert packing.packed(docs, f"{TOKENIZERS}/word_bpe_49k.json").count() == 64

    def held(batches):
        import gc

        for _ in batches:
            yield pa.RecordBatch.from_pydict({"held": [sum(type(x) is packing.Tokenizer for x in gc.get_objects())]})

    assert {r.held for r in docs.mapInArrow(held, "held bigint").collect()} == {0}


def _plain_tree_score(training, text, depth):
    """A text's log10 probability by a tree that is walked recursively, bit by bit."""
    def steps(raw):
        data = b"\n" * depth + context_tree.normal(raw.encode())
        for at in range(depth, len(data)):
            bits = f"{data[at]:08b}"
            for k in range(8):
                yield data[at - depth : at][::-1], bits[:k], int(bits[k])

    counts = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)
    for raw in training:
        for before, bits, bit in steps(raw):
            for d in range(depth + 1):
                counts[before[:d], bits][bit] += 1
                if d:
                    longer[before[: d - 1], bits].add(before[:d])

    @functools.cache
    def evidence(context, bits):
        """Log probabilities of the bits seen here: by this context alone, and weighted with all longer ones."""
        zeros, ones = counts[context, bits]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == depth:
            return own, own
        return own, np.logaddexp(own, sum(evidence(x, bits)[1] for x in longer[context, bits])) - math.log(2)

    def chance(before, bits, bit, d=0):
        seen = counts.get((before[:d], bits))
        if not seen:
            return 0.5
        own = (seen[bit] + 0.5) / (sum(seen) + 1)
        if d == depth or (before[: d + 1], bits) not in counts:
            return own
        alone, whole = evidence(before[:d], bits)
        weight = math.exp(alone - math.log(2) - whole)
        return weight * own + (1 - weight) * chance(before, bits, bit, d + 1)

    return sum(math.log10(chance(*step)) for step in steps(text or ""))


def test_context_tree_equals_a_recursive_one(spark, docs, nothing, monkeypatch):
    monkeypatch.setattr(context_tree, "PART_BYTES", 20_000)
    score = lambda rows, learned: {r.doc_id: r.score for r in context_tree.log_probabilities(rows, learned).collect()}
    learned = score(docs, F.expr("doc_id in (2, 4, 5, 8)"))
    assert len(learned) == len(TEXTS)
    for key, text in enumerate(TEXTS[:9]):
        assert learned[key] == pytest.approx(_plain_tree_score([TEXTS[k] for k in (2, 4, 5, 8)], text, context_tree.DEPTH), rel=1e-5)
    assert score(docs, F.lit(None).cast("boolean"))[3] == pytest.approx(4 * 8 * math.log10(0.5) + 8 * math.log10(0.5), rel=1e-5)
    assert score(nothing, F.lit(True)) == {}
    repeated = docs.select(F.lit(None).cast("bigint").alias("doc_id"), "text")
    assert context_tree.log_probabilities(repeated.union(repeated), F.lit(True)).count() == 2 * len(TEXTS)


def test_unigram_scores_with_few_common_words(docs):
    rows = {r.doc_id: r for r in word_counts.unigram_scores(docs, docs.where("doc_id = 5"), common=3).collect()}
    words = PROSE.split() + [None]
    expected = sum(np.log10((words.count(w) + 1) / (len(words) + len(set(words)) + 1)) for w in words)
    assert rows[5].base_score == pytest.approx(expected) and rows[5].n_known == rows[5].n_tokens == len(words)
    assert rows[0].n_tokens == 1


def test_fingerprints_survive_a_new_frame(docs):
    prints = {r.doc_id: r.f for r in docs.select("doc_id", spot_signatures.fingerprint("text").alias("f")).collect()}
    assert prints[5] == prints[6] and prints[0] == prints[1] == ""
    assert spot_signatures.likeness(prints[5], prints[7]) > 0.8 > spot_signatures.likeness(prints[5], prints[9])


def _plain_signatures(text):
    """Chains of a text, as tuples of words."""
    words = re.findall(r"(?:[^\x00-\x7f]|[0-9a-z])+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts = lambda word: word in spot_signatures.ANCHORS or texts.hashes(
        np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word.encode())]))[0] % spot_signatures.CHOSEN == 0
    found = set()
    for k, word in enumerate(words):
        content = [w for w in words[k + 1 :] if w not in spot_signatures.ANCHORS][: spot_signatures.CHAIN]
        if starts(word) and len(content) == spot_signatures.CHAIN:
            found.add((word, *content))
    return found or ({tuple(words)} if words else set())


def test_groups_of_fingerprints_match_brute_force(spark):
    chance = np.random.default_rng(4)
    vocabulary = [*"the of and to a in is on".split(), *(f"word{k}" for k in range(300))]
    rows = [None, "", "The", "one two"]
    for size in (20, 59, 60, 61, 62, 200):
        base = [vocabulary[int(k)] for k in np.where(chance.random(size) < 0.4, chance.integers(0, 8, size), chance.integers(8, 308, size))]
        rows += [" ".join(base), " ".join(base[: size - 3]), ", ".join(base).upper(), " ".join(base[size // 2 :])]
    sets = [_plain_signatures(text) for text in rows]
    found = spot_signatures.similar_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string"))
    expected = {}
    for k, own in enumerate(sets):
        like = [j for j, other in enumerate(sets) if own and 100 * len(own & other) >= 80 * len(own | other)]
        expected[k] = (len(own), min([expected[j][1] for j in like if j < k], default=k))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + rng.normal(0, 0.05, (20, 16)), np.repeat(base[:1], 15, 0)])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0]]
    rows = [(k, v) for k, v in enumerate([*x.tolist(), *odd])]
    found = {r.vec_id: r for r in vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    assert [found[k].n_links for k in range(len(x))] == (near.sum(1) - 1).tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k in range(len(x), len(rows)))


def test_rare_vector_links_are_audited(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 32))
    x[-4:] = x[:4] + rng.normal(0, 0.02, (4, 32))
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r.component_id for r in vector_links.linked_vectors(rows, audit=20).collect()}
    assert found == {k: k if k < 2996 else k - 2996 for k in range(3000)}
    units = vector_links._valid(rows.withColumnRenamed("vec_id", "id"), "embedding", 32)
    true = vector_links.true_links(units, 3000, 0.95, keep=10, sample=20)
    assert sorted(map(tuple, true.collect())) == [(k, 1) for k in (0, 1, 2, 3, 2996, 2997, 2998, 2999)]
    nothing = spark.createDataFrame([], "id bigint, other bigint, near double")
    assert vector_links.recall(nothing, true, 0.95) == 0
    with pytest.raises(RuntimeError, match="of the links"):
        vector_links.linked_vectors(rows, audit=20, rounds=1, least_recall=1.1)


def test_rounds_through_neighbours_find_more_links(spark):
    rng = np.random.default_rng(8)
    centres = np.repeat(rng.normal(size=(150, 24)), 20, 0)
    x = centres + rng.normal(0, 0.2, centres.shape)
    rows = spark.createDataFrame(list(enumerate(x.tolist())), "id bigint, embedding array<double>")
    units = vector_links._valid(rows, "embedding", 24).cache()
    true = vector_links.true_links(units, len(x), 0.95, keep=10, sample=2000).cache()
    graph, held = vector_links._first_neighbours(units, len(x), 3, 0.95, range(1)), []
    for _ in range(3):
        held.append(vector_links.recall(graph, true, 0.95))
        graph = vector_links.refined(graph, units, 10, 0.95)
    assert held[0] + 0.1 < held[1] < held[2]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the GNU General Public License, version 3"),
             ("a/x.py", ""), ("a/b/c/y.py", None), ("a/b/z.py", "# Licensed under the Apache License, Version 2.0"), ("q/w.py", "plain")]
    found = {r.path: (r.license, r.inherited_from) for r in licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/x.py"] == ("MIT", "a/") and found["a/b/c/y.py"] == ("GPL-3.0", "a/b/")
    assert found["a/b/z.py"] == ("Apache-2.0", None) and found["q/w.py"] == (None, None)


def test_licences_of_full_texts_and_of_notices_within_paragraphs(spark):
    texts = dict(licenses.full_texts())
    prose = "This long paragraph tells how the version under review was made. "
    files = [(f"{name}/LICENSE", f"Copyright 2020 A. Maker\n\n{text}") for name, text in texts.items()]
    files += [("MIT/x.py", ""), ("p/a", prose + "Released under the MIT License. " + prose),
              ("p/b", prose + "It is under the GNU Lesser General Public License, version 3. " + prose),
              ("p/c", "# Copyright 2020 A. Maker\n# " + texts["MIT"].replace("\n", "\n# ") + "\nimport os" * 500),
              ("p/d", prose + "A driving license is required. " + prose)]
    found = {r.path: r.license for r in licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {name: found[f"{name}/LICENSE"] for name in texts} == {name: name for name in texts}
    assert [found[path] for path in ("MIT/x.py", "p/a", "p/b", "p/c", "p/d")] == ["MIT", "MIT", "LGPL-3.0", "MIT", None]


def test_similar_sets_share_a_first_cell_and_others_with_common_shingles_do_not():
    chance = np.random.default_rng(3)
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint8)
    for percent in (40, 80, 90, 100):
        for size in (1, 2, 9, 10, 31, 64, 130, 1000):
            base = np.unique(chance.integers(0, 2**63, size).astype(np.uint64))
            sets = [base]
            for lost, added in [(0, 0), (0, 1), (1, 0), (1, 1), (size // 10, 0), (0, size // 9), (size // 20, size // 20), (size // 5, 0), (0, size // 4), (size // 2, 0), (0, size)]:
                sets.append(np.unique(np.append(chance.permutation(base)[lost:], chance.integers(0, 2**63, added).astype(np.uint64))))
            keys, cuts = shingle_join.first_cells(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), percent, none)
            first = [set(keys[a:b].tolist()) for a, b in zip(cuts, cuts[1:])]
            for i, x in enumerate(sets):
                for j, y in enumerate(sets):
                    if len(x) and 100 * len(np.intersect1d(x, y)) >= percent * len(np.union1d(x, y)):
                        assert first[i] & first[j], (percent, size, i, j)
    # Half of all shingles are shared, yet nobody meets.
    shared = chance.integers(0, 2**63, 150).astype(np.uint64)
    sets = [np.unique(np.append(shared, chance.integers(0, 2**63, 150).astype(np.uint64))) for _ in range(20)]
    keys, _ = shingle_join.first_cells(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 90, (np.sort(shared), np.full(150, 20, np.uint8)))
    assert len(np.unique(keys)) > 0.99 * len(keys)


def test_profiles_leave_out_no_similar_set():
    chance = np.random.default_rng(0)
    for size in (1, 3, 40, 130, 900, 5000):
        sets = [np.unique(chance.integers(0, 2**63, size).astype(np.uint64))]
        for share in (0.99, 0.95, 0.9, 0.8, 0.5, 0.9):
            old = sets[int(chance.integers(len(sets)))]
            sets.append(np.unique(np.append(old[chance.random(len(old)) < share], chance.integers(0, 2**63, 1 + size // 20).astype(np.uint64))))
        offsets = np.cumsum([0, *map(len, sets)])
        found = shingle_join.may_be_similar(shingle_join.profiles(np.concatenate(sets), offsets), np.diff(offsets), 80)
        like = [any(i != j and 100 * len(np.intersect1d(x, y)) >= 80 * len(np.union1d(x, y)) for j, y in enumerate(sets)) for i, x in enumerate(sets)]
        assert all(found[like]) if any(like) else True
