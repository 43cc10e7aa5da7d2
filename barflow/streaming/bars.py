"""Keeping the bars, their daily returns and the summary current as deliveries stream in.

Raw deliveries are read as a file stream with the declared schema.  The
three maintained tables are stored in ticker-hash buckets
(:mod:`barflow.plans.buckets`).  Each micro-batch upserts its rows into
the stored bars of the buckets it touches (the same merge as
:mod:`barflow.plans.merge`), then recomputes, for the tickers of those
buckets only, the daily returns over the whole stored history (a late bar
or a correction changes its own return and the next bar's) and the
summary over the lookback (whole-period volatility and drawdown read every
bar, so any change can move any column of its stock).  A batch therefore
rewrites the buckets it touches, not the whole table.

Exactly-once across restarts comes from two things: the stream's
checkpoint records which input files each batch read, and a batch's
tables count only once its commit entry is registered, under the batch id;
a replayed batch that was committed is skipped, one that was not is
written again into fresh attempt folders.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barflow import config
from barflow.operators import series
from barflow.operators.cleaning import has_close
from barflow.plans import buckets, merge, publish, tables
from barflow.sources.tables import BAR_LOADS_SCHEMA

STORED = merge.STORED
RETURNS = "stream_daily_returns"
SUMMARY = "stream_summary"
HELD = "held_deliveries"
OUTPUTS = (STORED, RETURNS, SUMMARY)
BUCKETS = 64

STORED_SCHEMA = merge.STORED_SCHEMA
RETURNS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("daily_return", T.DoubleType()),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        *[
            T.StructField(c, T.StringType() if c in ("macd_signal", "signal_scorecard") else T.DoubleType())
            for c in tables.SUMMARY_COLUMNS[1:]
        ],
    ]
)
SCHEMAS = {STORED: STORED_SCHEMA, RETURNS: RETURNS_SCHEMA, SUMMARY: SUMMARY_SCHEMA}


def _latest_committed(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    versions = buckets.committed_versions(spark, root, STORED)
    if before is not None:
        versions = [v for v in versions if v < before]
    return versions[-1] if versions else None


def upsert_batch(
    batch: DataFrame,
    batch_id: int,
    root: str,
    as_of: _dt.date = config.DEFAULT_AS_OF,
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE,
    bucket_count: int = BUCKETS,
    until: _dt.datetime | None = None,
) -> None:
    """Merge one micro-batch of raw deliveries into the buckets it touches and refresh them.

    With ``until``, deliveries loaded at that time or later are laid aside for
    :func:`release`, whatever files they came in.
    """
    spark = batch.sparkSession
    if until is not None:
        late = batch.where(F.col("loaded_at") >= F.lit(until))
        publish.publish_once(late.select(*BAR_LOADS_SCHEMA.names), root, HELD, str(batch_id))
        batch = batch.where(F.col("loaded_at") < F.lit(until))
    if batch_id in buckets.committed_versions(spark, root, STORED):
        return  # replay of a batch whose tables are already committed
    _upsert(batch, batch_id, _latest_committed(spark, root, before=batch_id), root, as_of, benchmark, risk_free, bucket_count)


def release(
    spark: SparkSession,
    root: str,
    as_of: _dt.date = config.DEFAULT_AS_OF,
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE,
    bucket_count: int = BUCKETS,
) -> None:
    """Merge all deliveries that a stopped stream laid aside; doing so again changes nothing.

    They become part of the newest batch, so the stream goes on after it.
    """
    entries = publish.catalog(spark, root).where((F.col("name") == HELD) & (F.col("row_count") > 0)).select("path").collect()
    if entries:
        rows = spark.read.schema(BAR_LOADS_SCHEMA).parquet(*[r["path"] for r in entries])
        last = _latest_committed(spark, root)
        _upsert(rows, -1 if last is None else last, last, root, as_of, benchmark, risk_free, bucket_count)


def _upsert(
    batch: DataFrame, version: int, prev: int | None, root: str, as_of: _dt.date, benchmark: str, risk_free: float, bucket_count: int
) -> None:
    spark = batch.sparkSession
    rows = batch.where(has_close()).withColumn(buckets.BUCKET, buckets.bucket_of("ticker", bucket_count))
    touched = sorted(r[buckets.BUCKET] for r in rows.select(buckets.BUCKET).distinct().collect())
    if not touched:
        return
    old = buckets.read_current(spark, root, STORED, STORED_SCHEMA, up_to=prev, parts=touched) if prev is not None else None

    merged = merge.merge_rows(old, rows.drop(buckets.BUCKET))
    merged = merged.withColumn(buckets.BUCKET, buckets.bucket_of("ticker", bucket_count))
    entries = buckets.write_buckets(merged, root, STORED, version, touched)
    new_paths = [e[2] for e in entries if e[2]]
    bars = merge.bars_of(spark.read.schema(STORED_SCHEMA).parquet(*new_paths)).select(*tables.BAR_COLUMNS)

    fresh_returns = series.with_daily_return(bars.select("ticker", "date", "close")).select(
        *[f.name for f in RETURNS_SCHEMA.fields]
    )
    fresh_summary = tables.summary_table(tables.lookback(bars, as_of), benchmark, risk_free)
    for name, fresh in ((RETURNS, fresh_returns), (SUMMARY, fresh_summary)):
        keyed = fresh.withColumn(buckets.BUCKET, buckets.bucket_of("ticker", bucket_count))
        entries += buckets.write_buckets(keyed, root, name, version, touched)
    buckets.commit(spark, root, list(OUTPUTS), version, entries)


def start(
    spark: SparkSession,
    source: str,
    root: str,
    files: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    **params,
) -> StreamingQuery:
    """Start the stream over the delivery files in folder ``source`` that match ``files``.

    Progress (the checkpoint) and the maintained tables live under ``root``.
    """
    reader = spark.readStream.schema(BAR_LOADS_SCHEMA).option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(lambda df, i: upsert_batch(df, i, root, **params)).option(
        "checkpointLocation", os.path.join(root, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def table_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """(folder, file pattern) that a stream reads for a table kept as one file or as a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{table}")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (f"{data_dir}/{table}", "*.parquet") if system.getFileStatus(path).isDirectory() else (data_dir, table)


def run_until_caught_up(spark: SparkSession, source: str, root: str, **kwargs) -> None:
    """Process every file available now, then stop."""
    query = start(spark, source, root, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"bar stream failed: {query.exception()}")


def current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A maintained table as of the newest committed batch; empty while no delivery with a close has arrived."""
    table = buckets.read_current(spark, root, name, SCHEMAS[name])
    return merge.bars_of(table) if name == STORED else table
