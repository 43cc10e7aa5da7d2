"""The seven published tables kept up to date from the loads that arrived since the last refresh.

All tables but the correlation matrix are stored in ticker-hash buckets
(:mod:`barflow.plans.buckets`).  A later load always wins over what is stored,
so only the new rows are cleaned; tickers whose bars they change are computed
again, and the stored rows of all others are kept.  A changed benchmark touches
every stock's returns, and any changed close the correlation matrix.

A refresh that stopped part way shows readers nothing but, at most, its new
correlation matrix; the next one takes in the same loads again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.config import RefreshParams
from barflow.operators import correlation, metrics
from barflow.plans import buckets, publish, tables

BARS = "date date, ticker string, open double, high double, low double, close double, volume bigint"
BUCKETS = 64
TAKEN = "loads taken in"
_VALUES = ("open", "high", "low", "close", "volume")


def _folder(root: str, params: RefreshParams) -> str:
    """Tables of other parameters are other tables."""
    return f"{root.rstrip('/')}/{params.tag()}"


def _from_enriched(enriched: DataFrame, prices: DataFrame, params: RefreshParams) -> dict[str, DataFrame]:
    return {
        "returns": tables.returns_from_enriched(enriched, prices, params.benchmark),
        "technicals": enriched.select(*tables.TECHNICALS_COLUMNS),
        "risk": enriched.select(*tables.RISK_COLUMNS),
        "summary": metrics.summary_rows(enriched, params.risk_free).select(*tables.SUMMARY_COLUMNS),
        "anomalies": tables.anomalies_table(prices, params.benchmark, enriched=enriched),
    }


def read_table(spark: SparkSession, root: str, name: str, params: RefreshParams = RefreshParams()) -> DataFrame:
    """The current rows of one of the seven tables."""
    folder = _folder(root, params)
    if name == "correlation":
        return publish.read_published(spark, folder, name)
    none = spark.createDataFrame([], BARS)
    schema = none.schema if name == "prices" else _from_enriched(tables.enriched_stocks(none, params.benchmark), none, params)[name].schema
    return buckets.read_current(spark, folder, name, schema)


def refresh(
    spark: SparkSession, raw: DataFrame, root: str, params: RefreshParams = RefreshParams(), until: _dt.datetime | None = None
) -> DataFrame:
    """Take in the loads since the last refresh, those after ``until`` (with a time zone) left for later.

    Returns the bars that changed, with their former values in ``before``,
    which is NULL for new ones.  All rows of one ``loaded_at`` must have arrived together.
    """
    folder = _folder(root, params)
    marks = publish.catalog(spark, folder).where(F.col("name") == TAKEN).agg(F.max(F.col("version").cast("bigint"))).first()[0]
    rows = raw if marks is None else raw.where(F.col("loaded_at") > F.timestamp_micros(F.lit(marks)))
    if until is not None:
        last = (until - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) // _dt.timedelta(microseconds=1)
        rows = rows.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(last)))
    else:
        last = rows.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    changes = _take_in(spark, rows, folder, params)
    if last is not None and last > (marks or 0):
        publish.register(spark, folder, [(TAKEN, str(last), "", None, None)])
    return changes


def _take_in(spark: SparkSession, rows: DataFrame, folder: str, params: RefreshParams) -> DataFrame:
    done = buckets.committed_versions(spark, folder, "prices")
    version = max(done, default=0) + 1
    before = buckets.read_current(spark, folder, "prices", BARS).select("ticker", "date", F.struct(*_VALUES).alias("before"))
    found = tables.prices_table(rows, params.as_of).join(before, ["ticker", "date"], "left")
    path, number = publish.write_attempt(found.where(~F.struct(*_VALUES).eqNullSafe(F.col("before"))), folder, "changes", str(version))
    changes = spark.read.parquet(path)
    if done and not number:
        return changes

    affected = changes.select("ticker").distinct()
    touched = sorted(r[0] for r in affected.select(buckets.bucket_of("ticker", BUCKETS)).distinct().collect())
    untouched = [b for b in range(BUCKETS) if b not in touched]
    entries: list[tuple] = []

    def store(name: str, new: DataFrame, replaced: DataFrame, key: list[str], parts: list[int] = touched) -> list[str]:
        """Write the buckets ``parts`` with ``new`` in place of the stored rows that ``replaced`` names; return the paths."""
        kept = buckets.read_current(spark, folder, name, new.schema, parts=parts).join(replaced, key, "left_anti")
        rows = kept.unionByName(new).withColumn(buckets.BUCKET, buckets.bucket_of("ticker", BUCKETS))
        written = buckets.write_buckets(rows, folder, name, version, parts)
        entries.extend(written)
        return [path for _, _, path, _, _ in written if path]

    paths = store("prices", changes.select(*tables.BAR_COLUMNS), changes.select("ticker", "date"), ["ticker", "date"])
    prices = buckets.read_current(spark, folder, "prices", BARS, parts=untouched)
    if paths:
        prices = prices.unionByName(spark.read.schema(BARS).parquet(*paths))
    own = prices.join(affected, "ticker", "left_semi")
    path, _ = publish.write_attempt(tables.enriched_stocks(own, params.benchmark), folder, "enriched_bars", str(version))
    changed_close = changes.where(~F.col("close").eqNullSafe(F.col("before.close")))
    for name, new in _from_enriched(spark.read.parquet(path), prices, params).items():
        if name == "returns" and not changed_close.where(F.col("ticker") == params.benchmark).isEmpty():
            every = prices.select("ticker").distinct()
            store(name, tables.returns_table(prices, params.benchmark), every, ["ticker"], list(range(BUCKETS)))
        else:
            store(name, new, affected, ["ticker"])
    if not done or not changed_close.where(F.col("ticker") != params.benchmark).isEmpty():
        universe = list(params.universe) if params.universe else None
        path, _ = publish.write_attempt(correlation.return_correlation(tables.stocks_of(prices, params.benchmark), universe), folder, "correlation_pairs", str(version))
        path, number = publish.write_attempt(correlation.to_matrix(spark.read.parquet(path), universe), folder, "correlation", str(version))
        entries.append(("correlation", str(version), path, number, None))
    buckets.commit(spark, folder, ["prices", "returns", "technicals", "risk", "summary", "anomalies"], version, entries)
    return changes


def changed_tickers(changes: DataFrame) -> DataFrame:
    """Per ticker, how many closes are new or differ, and since which session."""
    new = F.col("before").isNull()
    return changes.where(new | (F.col("close") != F.col("before.close"))).groupBy("ticker").agg(
        F.count_if(new).alias("added"), F.count_if(~new).alias("changed"), F.min("date").alias("first_date"))
