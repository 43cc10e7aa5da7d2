"""The seven published tables of every watchlist, each with its own benchmark and risk-free rate.

Figures that do not depend on the watchlist are computed once per ticker, or
once per ticker and benchmark, and then copied to the watchlists that hold the
ticker.  Only the correlation needs each watchlist's own calendar.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions import labels
from barflow.functions.numeric import round_half_even
from barflow.operators import correlation, metrics, watchlists
from barflow.plans import publish, tables
from barflow.plans.refresh import PARALLEL_WRITES, TABLE_NAMES


def summary(bars: DataFrame, lists: DataFrame, list_members: DataFrame) -> DataFrame:
    """The scorecard of each watchlist's stocks, in display order, at the watchlist's own rate.

    ``bars`` holds all tickers, as :func:`tables.summary_inputs` or :func:`tables.enriched_stocks` gives them.
    """
    figures = bars.groupBy("ticker").agg(
        metrics.last_bar(["close", "_close_year_ago", "rsi_14", "macd", "macd_signal", "ma_50"]).alias("last"),
        metrics.annualised_volatility_pct().alias("annualised_volatility_pct"),
        metrics.annualised_return_pct().alias("annualised_return_pct"),
        F.min("drawdown").alias("_min_drawdown"),
    )
    rows = watchlists.members(list_members).join(watchlists.risk_free_of(lists), "watchlist_id").join(figures, "ticker")
    return rows.select(
        "watchlist_id",
        "position",
        "ticker",
        round_half_even("last.close", 2).alias("current_price"),
        metrics.one_year_return_pct(F.col("last.close"), F.col("last._close_year_ago")).alias("return_1y_pct"),
        "annualised_volatility_pct",
        metrics.sharpe_ratio("annualised_return_pct", "annualised_volatility_pct", F.col("risk_free")).alias("sharpe_ratio"),
        round_half_even(F.col("_min_drawdown") * F.lit(100.0), 2).alias("max_drawdown_pct"),
        round_half_even("last.rsi_14", 1).alias("current_rsi"),
        labels.macd_trend("last.macd", "last.macd_signal").alias("macd_signal"),
        labels.scorecard("last.rsi_14", "last.macd", "last.macd_signal", "last.close", "last.ma_50").alias("signal_scorecard"),
    )


def correlations(prices: DataFrame, list_members: DataFrame) -> DataFrame:
    """Return correlations among each watchlist's stocks, listwise per watchlist."""
    targets = watchlists.members(list_members).select("watchlist_id", "ticker")
    copies = watchlists.fan_out_join(targets, correlation.close_series(prices))
    return correlation.series_correlation(copies, "forward", group=["watchlist_id"])


def returns(stocks: DataFrame, lists: DataFrame, list_members: DataFrame) -> DataFrame:
    """Daily and cumulative returns of each watchlist's stocks, next to its benchmark's; made once per stock and benchmark."""
    members = watchlists.members(list_members).join(lists.select("watchlist_id", "benchmark"), "watchlist_id").where("ticker <> benchmark")
    bench = stocks.join(lists.select(F.col("benchmark").alias("ticker")).distinct(), "ticker", "left_semi").select(
        F.col("ticker").alias("benchmark"), "date", F.col("daily_return").alias("benchmark_return"))
    both = stocks.join(members.select("ticker", "benchmark").distinct(), "ticker").join(bench, ["benchmark", "date"], "left")
    both = both.withColumn("alpha", F.col("daily_return") - F.col("benchmark_return"))
    pair = F.struct("ticker", "benchmark").alias("pair")
    rows = watchlists.fan_out_join(members.select("watchlist_id", pair), both.select(pair, *[c for c in tables.RETURNS_COLUMNS if c != "ticker"]), "pair")
    return rows.select("watchlist_id", "date", "pair.ticker", *tables.RETURNS_COLUMNS[2:])


def refresh(prices: DataFrame, lists: DataFrame, list_members: DataFrame, root: str, version: str) -> DataFrame:
    """Publish the seven tables of all watchlists together and return (watchlist_id, table_name, row_count).

    Readers see the former version of all tables until every one is written.
    A watchlist without rows in a table is counted with 0.
    """
    spark = prices.sparkSession
    path, _ = publish.write_attempt(prices, root, "shared_prices", version)
    prices = spark.read.schema(prices.schema).parquet(path)
    path, _ = publish.write_attempt(tables.enriched_stocks(prices.select("ticker", "date", "close"), benchmark=""), root, "enriched_bars", version)
    enriched = spark.read.parquet(path)
    stocks = watchlists.members(list_members).join(lists.select("watchlist_id", "benchmark"), "watchlist_id").where("ticker <> benchmark")

    def per_stock(rows: DataFrame, columns: list[str]) -> DataFrame:
        return watchlists.fan_out_join(stocks.select("watchlist_id", "ticker"), rows.select(*columns)).select("watchlist_id", *columns)

    builders = {
        "prices": lambda: watchlists.fan_out_join(watchlists.watchlist_tickers(lists, list_members), prices).select("watchlist_id", *tables.BAR_COLUMNS, "is_benchmark"),
        "returns": lambda: returns(enriched.select("ticker", "date", "daily_return", "cumulative_return"), lists, list_members),
        "technicals": lambda: per_stock(enriched, tables.TECHNICALS_COLUMNS),
        "risk": lambda: per_stock(enriched, tables.RISK_COLUMNS),
        "summary": lambda: summary(enriched, lists, list_members),
        "correlation": lambda: correlations(prices, list_members),
        "anomalies": lambda: per_stock(metrics.anomalies(enriched.select("ticker", "date", "close", "daily_return")), tables.ANOMALY_COLUMNS),
    }
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        written = dict(zip(TABLE_NAMES, pool.map(lambda name: publish.write_attempt(builders[name](), root, name, version), TABLE_NAMES)))
    publish.register(spark, root, [(name, version, path, rows, None) for name, (path, rows) in written.items()])

    counts = None
    for name, (path, _) in written.items():
        own = spark.read.schema("watchlist_id bigint").parquet(path).groupBy("watchlist_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        counts = own if counts is None else counts.unionByName(own)
    every = lists.select("watchlist_id", F.explode(F.array(*map(F.lit, TABLE_NAMES))).alias("table_name"))
    return every.join(counts, ["watchlist_id", "table_name"], "left").select("watchlist_id", "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count"))
