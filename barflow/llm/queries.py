"""The operators applied to whole tables with production parameters: ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.llm import (alignment, byte_bpe, context_tree, identifiers, language, neighbours, packing, quality, ranked_search,
                         repeated_passages, shingle_join, spot_signatures, texts, vector_links, word_counts)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and its probability of every document, learned from four fifths of the labelled ones."""
    docs = _read(spark, data_dir, "documents")
    held_out = texts.remainder("doc_id", 5) == 0
    net = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(net, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = _read(spark, data_dir, "documents")
    held_out = texts.remainder("doc_id", 5) == 0
    model = quality.train(docs, _read(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans by format, and all spans."""
    found = identifiers.identifiers(_read(spark, data_dir, "documents"))

    def listed(spans) -> Column:
        """``kind:start:end`` of each span, by kind and start."""
        order = F.create_map(*[F.lit(x) for k, kind in enumerate([*identifiers.KINDS, identifiers.SECRET]) for x in (kind, k)])
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(order[s.kind].alias("k"), s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in identifiers.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(F.concat("spans", "added")).alias("spans"),
                        F.size(F.filter("added", lambda s: s.kind == identifiers.SECRET)).cast("long").alias("n_secret"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents, packed into sequences of 4096 tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return packing.packed(_read(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_groups(_read(spark, data_dir, "documents"), words=3, percent=90)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    ranks = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    ids = _read(spark, data_dir, "documents").select("doc_id", byte_bpe.encoded("text", ranks).alias("ids"))
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decoded("ids", ranks), 256).alias("decoded_sha256"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike the fingerprint of each document is to that of an edited copy, and to that of another document.

    The edited copy has its second half replaced by the start of the next document.
    """
    def compare(run: list[str]) -> list[dict]:
        pairs = list(zip(run, run[1:]))
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in pairs]
        data = [text.encode() for text in run + edited]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in data])])
        prints = spot_signatures.written(*spot_signatures.signatures(np.frombuffer(b"".join(data), np.uint8), offsets))
        own, changed = prints[: len(run)], prints[len(run) :]
        return [{"n_chars": len(a), "edited_sha256": hashlib.sha256(e.encode()).hexdigest(), "fingerprint": x, "edited_fingerprint": y,
                 "near_edited": spot_signatures.likeness(x, y), "near_next": spot_signatures.likeness(x, z)}
                for (a, _), e, x, y, z in zip(pairs, edited, own, changed, own[1:])]

    result = "n_chars bigint,edited_sha256 string,fingerprint string,edited_fingerprint string,near_edited double,near_next double"
    return neighbours.with_following(_read(spark, data_dir, "documents"), "doc_id", "text", compare, result)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is to a byte model and to a plain word model, both without a seventh of the corpus."""
    docs = _read(spark, data_dir, "documents")
    held_out = texts.remainder("doc_id", 7) == 2
    training = docs.where(~held_out)
    words = word_counts.unigram_scores(docs, training)
    scores = context_tree.log_probabilities(docs, ~held_out)
    return scores.join(words, "doc_id").select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vector_links.linked_vectors(_read(spark, data_dir, "embeddings"))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.link_statistics(_read(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranked_search.ranked(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps when all passages of 200 bytes that stand more than once in the corpus are removed."""
    found = repeated_passages.without_repeats(_read(spark, data_dir, "documents"), keep_first=False)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
