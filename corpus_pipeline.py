"""From raw documents to packed training sequences, one restartable stage after another.

Each stage takes ``(spark, docs, data_dir)``, works on everything the stage
before it kept, and is written as Parquet before the next one reads it.  All
but the last return the columns of ``documents``.  A run that was stopped goes
on after its last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.llm import identifiers, language, packing, quality, shingle_join
from barflow.plans import publish
from barflow.plans.refresh import input_fingerprint
from barflow.session import shared_dir

# With no language likelier than this, a text is in none that the corpus knows.
LEAST_LANGUAGE_SCORE = 0.3
LEAST_QUALITY = 0.3


def _where(docs: DataFrame, found: Column, kept: Column) -> DataFrame:
    """The documents for which ``kept`` holds, an expression of the column ``found``; theirs may have any names."""
    return docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).where(kept).select("doc.*")


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language of the corpus."""
    kept = (F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return _where(docs, language.language(language.train(docs), "text"), kept)


def of_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that look like those labelled as poor."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _where(docs, quality.quality(model, "text"), F.col("found") >= LEAST_QUALITY)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group that shares four fifths of its five-word shingles."""
    groups = shingle_join.similar_groups(docs, words=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id", "text_hash")
    # Documents are told apart by their text as well, should an id repeat.
    same = (docs["doc_id"] == copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    return docs.join(copies, same, "left_anti")


def without_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = identifiers.masked(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 4096."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", in_known_language),
    ("quality", of_good_quality),
    ("near copies", without_near_copies),
    ("identifiers", without_identifiers),
    ("packing", in_sequences),
]


def run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``.

    Stages are kept under ``root``, by default in the cluster's shared folder.
    Those that an earlier run over the same files has finished are read, not made again.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    version = "-".join(input_fingerprint(files) for files in (docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    root = root or f"{shared_dir(spark).rstrip('/')}/corpus"
    for number, (name, stage) in enumerate(STAGES):
        table = f"{number}-{name.replace(' ', '-')}"
        if publish.entry(spark, root, table, version) is None:
            publish.publish(stage(spark, docs, data_dir), root, table, version)
        docs = publish.read_published(spark, root, table, version)
    return docs
