"""Tables stored in ticker-hash buckets, so that an update rewrites only the buckets it touches.

A bucketed table is a set of catalog entries, one per (bucket, version).
An update writes the new rows of the touched buckets in one job, into a
fresh attempt folder partitioned by bucket, and registers one entry per
bucket.  The entries count only once the update's *commit* entry (name
``<table>.commit``) is registered, so an update stopped part way changes
nothing that readers see, and a rerun rewrites it into a new attempt.  The
current table is, for every bucket, its newest committed version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.plans import publish

BUCKET = "_bucket"


def bucket_of(ticker: str = "ticker", buckets: int = 64):
    return F.pmod(F.xxhash64(F.col(ticker)), F.lit(buckets)).cast("int")


def committed_versions(spark: SparkSession, root: str, table: str) -> list[int]:
    rows = publish.catalog(spark, root).where(F.col("name") == f"{table}.commit").select("version").collect()
    return sorted({int(r["version"]) for r in rows})


def _current_paths(
    spark: SparkSession, root: str, table: str, up_to: int | None, parts: list[int] | None = None
) -> list[str]:
    versions = committed_versions(spark, root, table)
    if up_to is not None:
        versions = [v for v in versions if v <= up_to]
    if not versions:
        return []
    entries = publish.catalog(spark, root).where(
        (F.col("name") == table) & F.col("version").cast("bigint").isin(versions)
    )
    if parts is not None:
        entries = entries.where(F.col("part").isin(parts))
    newest = entries.groupBy("part").agg(
        F.max_by("path", F.struct(F.col("version").cast("bigint"), "published_at")).alias("path")
    )
    # An empty path marks a bucket that an update left without rows.
    return sorted(r["path"] for r in newest.collect() if r["path"])


def read_current(
    spark: SparkSession, root: str, table: str, schema, up_to: int | None = None, parts: list[int] | None = None
) -> DataFrame:
    """Every bucket's (or the listed buckets') newest committed rows, up to version ``up_to``."""
    paths = _current_paths(spark, root, table, up_to, parts)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_buckets(df: DataFrame, root: str, table: str, version: int, touched: list[int]) -> list[tuple]:
    """Write ``df`` (with a ``_bucket`` column) as the new version of the ``touched`` buckets.

    Returns the catalog entries, unregistered, so that the caller can
    register every table of one update together with its commit.  A
    touched bucket that ends up without rows gets an empty entry, which
    hides its older rows.
    """
    spark = df.sparkSession
    attempt = f"{root.rstrip('/')}/{table}/version={version}/attempt={uuid.uuid4().hex}"
    # One task per bucket writes one file per bucket, instead of every task a file in every bucket.
    df.repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(attempt)
    entries = []
    for b in touched:
        path = f"{attempt}/{BUCKET}={b}"
        entries.append((table, str(version), path if publish.path_exists(spark, path) else "", None, int(b)))
    return entries


def commit(spark: SparkSession, root: str, tables: list[str], version: int, entries: list[tuple]) -> None:
    """Register the bucket entries of one update and then its commit entries."""
    publish.register(spark, root, entries)
    publish.register(spark, root, [(f"{t}.commit", str(version), "", None, None) for t in tables])
