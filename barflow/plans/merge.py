"""The stored bars table, maintained by merging loads into it as an upsert on (ticker, date).

The stored table keeps, per key, the winning raw fields in pick order
(``loaded_at``, ``load_id``, close, volume, ...).  Merging a batch of loads
is then a union with the batch's own winners and a ``max`` per key: an
aggregate that Spark combines map-side, and that gives the same table
whatever order loads arrive in and however often one is merged.

The table is kept in ticker-hash buckets (:mod:`barflow.plans.buckets`):
a merge rewrites only the buckets its loads touch, records the loads it
merged with a hash of their rows, and becomes visible with one commit entry.  A
load whose rows have not changed since is skipped, and a merge that stopped part way is
never visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.operators.cleaning import KEY, PICK_ORDER, current_rows, has_close, to_bars
from barflow.plans import buckets
from barflow.sources.tables import BAR_LOADS_SCHEMA

STORED = "stored_bars"
MERGED = "merged_loads"
BUCKETS = 64

STORED_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("pick", T.StructType([BAR_LOADS_SCHEMA[c] for c in PICK_ORDER])),
    ]
)
MERGED_SCHEMA = T.StructType([T.StructField("load_id", T.LongType()), T.StructField("content", T.LongType())])


def stored_form(rows: DataFrame) -> DataFrame:
    """(ticker, date, pick) from raw-shaped winner rows."""
    return rows.select(*KEY, F.struct(*[F.col(c) for c in PICK_ORDER]).alias("pick"))


def merge_rows(stored: DataFrame | None, loads: DataFrame) -> DataFrame:
    """The stored rows after upserting ``loads`` (raw bar rows) into them.

    Loads are dealt by key before they are sorted for the pick, so that a task
    sorts its share of the keys and not all rows of a large input file.
    """
    incoming = stored_form(current_rows(loads.repartition(*KEY)))
    if stored is None:
        return incoming
    return stored.select(*KEY, "pick").unionByName(incoming).groupBy(*KEY).agg(F.max("pick").alias("pick"))


def bars_of(stored: DataFrame) -> DataFrame:
    """The bars schema of a stored table."""
    return to_bars(stored.select(*KEY, *[F.col(f"pick.{c}").alias(c) for c in PICK_ORDER]))


def _latest_version(spark: SparkSession, root: str) -> int:
    versions = buckets.committed_versions(spark, root, STORED)
    return versions[-1] if versions else 0


def merged_loads(spark: SparkSession, root: str) -> DataFrame:
    """(load_id, content) of every load as it was merged."""
    return buckets.read_current(spark, root, MERGED, MERGED_SCHEMA)


def merge_loads(
    spark: SparkSession, raw: DataFrame, root: str, load_ids: DataFrame | None = None, bucket_count: int = BUCKETS
) -> int:
    """Merge the loads of ``raw`` not merged yet (or only ``load_ids``); return the new version.

    A load whose rows have changed since it was merged is merged again: more
    rows, or other values.  Returns the current version unchanged when every
    load was merged before.
    """
    current = _latest_version(spark, root)
    # A sum of row hashes does not depend on their order, and copies of a row count.
    row = F.xxhash64(*[F.col(c) for c in (*KEY, *PICK_ORDER)])
    candidates = raw.groupBy("load_id").agg(F.sum(F.shiftright(row, 24)).alias("content"))
    if load_ids is not None:
        candidates = candidates.join(load_ids.select("load_id").distinct(), "load_id")
    known = merged_loads(spark, root)
    pending = candidates.join(known, ["load_id", "content"], "left_anti")
    if pending.isEmpty():
        return current
    version = current + 1
    rows = raw.join(pending, "load_id", "left_semi").where(has_close())
    rows = rows.withColumn(buckets.BUCKET, buckets.bucket_of("ticker", bucket_count))
    touched = sorted(r[buckets.BUCKET] for r in rows.select(buckets.BUCKET).distinct().collect())
    entries = []
    if touched:
        old = buckets.read_current(spark, root, STORED, STORED_SCHEMA, parts=touched)
        merged = merge_rows(old, rows.drop(buckets.BUCKET)).withColumn(
            buckets.BUCKET, buckets.bucket_of("ticker", bucket_count)
        )
        entries += buckets.write_buckets(merged, root, STORED, version, touched)
    # The load list is one more bucketed table whose buckets are the merges themselves.
    log = pending.withColumn(buckets.BUCKET, F.lit(version).cast("int"))
    entries += buckets.write_buckets(log, root, MERGED, version, [version])
    buckets.commit(spark, root, [STORED, MERGED], version, entries)
    return version


def stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """The current bars of the stored table."""
    return bars_of(buckets.read_current(spark, root, STORED, STORED_SCHEMA))
