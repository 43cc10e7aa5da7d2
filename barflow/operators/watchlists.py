"""Watchlists: the universe of a report, matched to vendor symbols.

Members are typed by people, so a member's ticker is matched after
trimming surrounding white space and upper-casing.  A watchlist's tickers
are its distinct members plus its benchmark index.

Per-ticker figures do not depend on the watchlist, so they are computed
once per ticker and only then joined to the members; only jobs whose
result depends on the whole watchlist (its own calendar for correlation)
copy bars per watchlist.  That copy goes through :func:`fan_out_join`,
which salts tickers that sit in many watchlists so that no task receives
every watchlist's copy of a hot ticker.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import config

# Watchlist memberships of one ticker that a single join task takes on.
MEMBERSHIPS_PER_TASK = 64


def resolve(ticker_col: str = "ticker"):
    """Vendor symbol of a typed ticker: trimmed and upper-cased."""
    return F.upper(F.regexp_replace(ticker_col, r"(?U)^\s+|\s+$", ""))


def members(watchlist_members: DataFrame) -> DataFrame:
    """Distinct (watchlist_id, ticker) members, each at its smallest display position."""
    return (
        watchlist_members.select("watchlist_id", resolve().alias("ticker"), "position")
        .groupBy("watchlist_id", "ticker")
        .agg(F.min("position").alias("position"))
    )


def watchlist_tickers(watchlists: DataFrame, watchlist_members: DataFrame) -> DataFrame:
    """(watchlist_id, ticker, is_benchmark): the distinct members plus the benchmark."""
    stocks = members(watchlist_members).select("watchlist_id", "ticker", F.lit(False).alias("is_benchmark"))
    bench = watchlists.select("watchlist_id", F.col("benchmark").alias("ticker"), F.lit(True).alias("is_benchmark"))
    return stocks.unionByName(bench).groupBy("watchlist_id", "ticker").agg(
        F.max("is_benchmark").alias("is_benchmark")
    )


def fan_out_join(targets: DataFrame, bars: DataFrame, key: str = "ticker") -> DataFrame:
    """Join each (group, ticker) target row to all bars of its ticker.

    A ticker with many targets (an index in every watchlist) would put all
    of its copies in one task.  Each ticker gets ``ceil(targets / 64)``
    salts: its target rows are spread over them and its bars are copied to
    each, so a task produces at most 64 copies of one ticker's bars.
    """
    salts = targets.groupBy(key).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(MEMBERSHIPS_PER_TASK)).cast("int").alias("_salts")
    )
    salted_targets = targets.join(salts, key).withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in targets.columns]), F.col("_salts")).cast("int")
    ).drop("_salts")
    salted_bars = bars.join(salts, key).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - F.lit(1)))
    ).drop("_salts")
    return salted_targets.join(salted_bars, [key, "_salt"]).drop("_salt")


def watchlist_bars(prices: DataFrame, watchlists: DataFrame, watchlist_members: DataFrame) -> DataFrame:
    """Each watchlist's stock and benchmark bars: (watchlist_id, ticker, date, close, is_benchmark)."""
    targets = watchlist_tickers(watchlists, watchlist_members)
    return fan_out_join(targets, prices.select("ticker", "date", "close")).select(
        "watchlist_id", "ticker", "date", "close", "is_benchmark"
    )


def member_ticker_check(watchlist_members: DataFrame, bars: DataFrame) -> DataFrame:
    """How each typed member ticker resolves, how often it is typed, and whether it has bars."""
    typed = watchlist_members.groupBy("watchlist_id", "ticker").agg(F.count(F.lit(1)).alias("copies"))
    typed = typed.withColumn("resolved", resolve())
    spellings = typed.groupBy("watchlist_id", "resolved").agg(F.count(F.lit(1)).alias("_spellings"))
    known = bars.select(F.col("ticker").alias("resolved")).distinct().withColumn("has_bars", F.lit(True))
    return (
        typed.join(spellings, ["watchlist_id", "resolved"])
        .join(known, "resolved", "left")
        .select(
            "watchlist_id",
            "ticker",
            "resolved",
            "copies",
            F.coalesce("has_bars", F.lit(False)).alias("has_bars"),
            ((F.col("_spellings") > 1) | (F.col("copies") > 1)).alias("repeated"),
        )
    )


def ticker_freshness(
    raw: DataFrame,
    watchlists: DataFrame,
    watchlist_members: DataFrame,
    as_of_ts: _dt.datetime = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc),
    max_age_hours: float = config.MAX_AGE_HOURS,
) -> DataFrame:
    """Latest load time per watchlist ticker and whether it is stale at ``as_of_ts``.

    Stale means never loaded, or strictly older than ``max_age_hours``.
    """
    ts = F.lit(as_of_ts)
    last = (
        raw.where(F.col("loaded_at") <= ts)
        .groupBy("ticker")
        .agg(F.max("loaded_at").alias("last_loaded_at"))
    )
    limit_us = int(round(max_age_hours * 3600 * 1_000_000))
    age_us = F.unix_micros(ts) - F.unix_micros(F.col("last_loaded_at"))
    return (
        watchlist_tickers(watchlists, watchlist_members)
        .join(last, "ticker", "left")
        .select(
            "watchlist_id",
            "ticker",
            "last_loaded_at",
            (F.col("last_loaded_at").isNull() | (age_us > F.lit(limit_us))).alias("stale"),
        )
    )


def ingest_report(prices: DataFrame, watchlists: DataFrame, watchlist_members: DataFrame) -> DataFrame:
    """Bars per watchlist ticker (0 when none), plus one total row per watchlist with ticker NULL."""
    per_ticker = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    rows = (
        watchlist_tickers(watchlists, watchlist_members)
        .join(per_ticker, "ticker", "left")
        .select(
            "watchlist_id",
            "ticker",
            F.coalesce("bars", F.lit(0).cast("bigint")).alias("bars"),
            "first_date",
            "last_date",
        )
    )
    totals = rows.groupBy("watchlist_id").agg(
        F.sum("bars").cast("bigint").alias("bars"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ).select("watchlist_id", F.lit(None).cast("string").alias("ticker"), "bars", "first_date", "last_date")
    return rows.unionByName(totals)


def risk_free_of(watchlists: DataFrame) -> DataFrame:
    """(watchlist_id, benchmark, risk_free, currency_symbol); a missing rate is the default."""
    return watchlists.select(
        "watchlist_id",
        "benchmark",
        F.coalesce("risk_free_rate", F.lit(config.DEFAULT_RISK_FREE)).alias("risk_free"),
        "currency_symbol",
    )
