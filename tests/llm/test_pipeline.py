"""The corpus pipeline over a small folder.  The texts are made up for these tests."""

import os

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    chance = np.random.default_rng(6)
    words = {"en": "the old house by river stood when people of town came to see it and".split(), "fr": "la vieille maison près de rivière où les gens du village sont venus pour voir".split()}
    text = lambda lang, size: " ".join(chance.choice(words[lang], size))
    docs = [(k, text(lang := ("en", "fr")[k % 2], 80), lang, "web", 0) for k in range(120)]
    near = docs[0][1]
    docs += [(200, near, "en", "web", 0), (201, near + " today", "en", "web", 0), (202, None, None, None, None), (203, "", "en", "web", 0), (204, "12 34 !!", "en", "web", 0),
             (205, text("en", 60) + " write to a.b@example.com " + text("en", 60), "en", "web", 0), (206, text("fr", 20000), "fr", "web", 0), (1, near, "en", "web", 0)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id bigint, text string, lang string, source string, n_chars bigint, found double").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(120)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_and_one_of_each_group(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first = corpus_pipeline.in_known_language(spark, docs, folder)
    assert first.columns == docs.columns and first.where("doc_id in (202, 203, 204)").isEmpty() and first.count() >= 120
    left = sorted(r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, folder).select("doc_id").collect())
    assert left == [*range(120), 202, 203, 204, 205, 206]  # the other text with id 1 is a copy
    assert corpus_pipeline.without_near_copies(spark, docs.where("false"), folder).isEmpty()


def test_a_stopped_run_goes_on_after_its_last_stage(spark, folder, scratch, monkeypatch):
    stages, made = corpus_pipeline.STAGES, []

    def counted(name, stage):
        def run(*arguments):
            made.append(name)
            if len(made) == 3:
                raise RuntimeError("stopped")
            return stage(*arguments)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*stage) for stage in stages])
    root = os.path.join(scratch, "stages")
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, folder, root)
    pieces = corpus_pipeline.run(spark, folder, root)
    assert made == [name for name, _ in stages[:3]] + [name for name, _ in stages[2:]]
    assert {r.doc_id for r in pieces.select("doc_id").collect()} >= {0, 205, 206} and pieces.where("doc_id in (200, 201, 204)").isEmpty()
