"""The daily refresh: raw deliveries to the seven published tables, resumable.

Every table of one refresh is published at the same version, made of the
parameters and the set of input files.  A refresh that stopped part way is
resumed by starting it again with the same parameters: tables already in
the catalog are skipped, a table whose write never committed is written
again into a fresh attempt folder, and a rerun with unchanged input
publishes nothing new.

Work is shared through written tables rather than recomputation: the
prices table is read back from its published copy, and the fully windowed
stock frame is published once as ``enriched_bars`` and read back by the
returns, technicals, risk, summary and anomalies tables.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.config import RefreshParams
from barflow.operators import correlation, metrics
from barflow.plans import publish, tables

# Tables of one refresh written at the same time once the shared inputs exist.
PARALLEL_WRITES = 4

TABLE_NAMES = ("prices", "returns", "technicals", "risk", "summary", "correlation", "anomalies")


class DuplicateBars(RuntimeError):
    """Raised when a (ticker, date) repeats after cleaning."""


def input_fingerprint(df: DataFrame) -> str:
    """A short digest of the files a DataFrame reads: their paths, sizes and times of change."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = df.select(file.alias("file")).distinct().agg(F.bit_xor("file"), F.count("*")).first()
    return hashlib.sha1(str(tuple(files)).encode()).hexdigest()[:12]


def assert_unique_bars(bars: DataFrame) -> None:
    """Fail clearly if any (ticker, date) occurs twice."""
    repeated = bars.groupBy("ticker", "date").count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        keys = ", ".join(f"{r['ticker']} {r['date']}" for r in repeated)
        raise DuplicateBars(f"ticker and session repeat after cleaning: {keys}")


def refresh(spark: SparkSession, raw: DataFrame, root: str, params: RefreshParams = RefreshParams()) -> DataFrame:
    """Build and publish the seven tables under ``root``; return (table_name, row_count)."""
    version = f"{params.tag()}-{input_fingerprint(raw)}"
    # One read of the catalog tells which tables this version already has.
    done = {
        r["name"]: int(r["row_count"])
        for r in publish.catalog(spark, root)
        .where(F.col("version") == version)
        .orderBy(F.col("published_at").desc())
        .collect()
    }

    if "prices" not in done:
        prices = tables.prices_table(raw, params.as_of)
        done["prices"] = publish.publish(prices, root, "prices", version, validate=assert_unique_bars)
    prices = publish.read_published(spark, root, "prices", version)

    written: list[tuple] = []

    def write(name: str, build) -> None:
        path, rows = publish.write_attempt(build(), root, name, version)
        written.append((name, version, path, rows, None))

    def correlation_matrix() -> DataFrame:
        # The long pairs are written first, so the matrix's column names and its
        # rows come from the same small table instead of two computations.
        universe = list(params.universe) if params.universe else None
        long = correlation.return_correlation(tables.stocks_of(prices, params.benchmark), universe)
        path, rows = publish.write_attempt(long, root, "correlation_pairs", version)
        written.append(("correlation_pairs", version, path, rows, None))
        return correlation.to_matrix(spark.read.parquet(path), universe)

    # Tables are independent once their inputs exist, so they are written side
    # by side, each into its own attempt folder, and registered from this thread
    # as they finish.  The correlation needs only the
    # prices and runs while the windowed stock frame is built.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = []
        if "correlation" not in done:
            futures.append(pool.submit(write, "correlation", correlation_matrix))
        if "enriched_bars" not in done:
            done["enriched_bars"] = publish.publish(
                tables.enriched_stocks(prices, params.benchmark), root, "enriched_bars", version
            )
        enriched = publish.read_published(spark, root, "enriched_bars", version)
        builders = {
            "returns": lambda: tables.returns_from_enriched(enriched, prices, params.benchmark),
            "technicals": lambda: enriched.select(*tables.TECHNICALS_COLUMNS),
            "risk": lambda: enriched.select(*tables.RISK_COLUMNS),
            "summary": lambda: metrics.summary_rows(enriched, params.risk_free).select(*tables.SUMMARY_COLUMNS),
            "anomalies": lambda: tables.anomalies_table(prices, params.benchmark, enriched=enriched),
        }
        futures += [pool.submit(write, name, build) for name, build in builders.items() if name not in done]
        # Each table counts as soon as it is written, so a stopped run repeats none of the finished ones.
        for future in as_completed(futures):
            future.result()
            while written:
                entry = written.pop()
                publish.register(spark, root, [entry])
                done[entry[0]] = entry[3]
    _make_current(spark, root, version)
    return spark.createDataFrame(
        [(name, done[name]) for name in TABLE_NAMES], "table_name string, row_count bigint"
    )


def _make_current(spark: SparkSession, root: str, version: str) -> None:
    """Register the tables of ``version`` again where another version was published after it."""
    entries = publish.catalog(spark, root).where(F.col("name").isin(list(TABLE_NAMES)))
    latest = entries.groupBy("name").agg(F.max_by("version", "published_at").alias("latest"))
    own = entries.where(F.col("version") == version).groupBy("name").agg(F.min_by(F.struct("path", "row_count"), "published_at").alias("own"))
    stale = own.join(latest, "name").where(F.col("latest") != version).collect()
    if stale:
        publish.register(spark, root, [(r["name"], version, r["own"]["path"], r["own"]["row_count"], None) for r in stale])


def read_tables(spark: SparkSession, root: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """The latest published version of each named table."""
    return {name: publish.read_published(spark, root, name) for name in names}
