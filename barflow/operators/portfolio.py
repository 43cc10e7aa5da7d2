"""Watchlists held as portfolios: one synthetic return series for each, and its figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.numeric import round_half_even
from barflow.operators import metrics, series, watchlists


def portfolio_returns(returns: DataFrame, targets: DataFrame) -> DataFrame:
    """Mean return of each watchlist's stocks on every date on which any of them has one: (watchlist_id, date, daily_return)."""
    held = watchlists.fan_out_join(targets.select("watchlist_id", "ticker"), returns.where("daily_return IS NOT NULL").select("ticker", "date", "daily_return"))
    return held.groupBy("watchlist_id", "date").agg(F.avg("daily_return").alias("daily_return"))


def total_return_pct(ret: str = "daily_return"):
    """Aggregate: compounded return in percent, to 2 decimals."""
    return round_half_even((F.product(F.lit(1.0) + F.col(ret)) - F.lit(1.0)) * F.lit(100.0), 2)


def watchlist_portfolio_report(returns: DataFrame, lists: DataFrame, list_members: DataFrame) -> DataFrame:
    """Return, risk and drawdown of each watchlist with equal weights, rebalanced daily, next to its benchmark.

    The portfolio is worth 1 before its first date, so a fall on that date
    counts.  The benchmark's return runs from the first to the last date of the
    portfolio.
    """
    key = ["watchlist_id"]
    daily = portfolio_returns(returns, watchlists.members(list_members))
    value = F.product(F.lit(1.0) + F.col("daily_return")).over(series.running(key))
    daily = daily.withColumn("value", value)
    highest = F.greatest(F.lit(1.0), F.max("value").over(series.running(key)))
    daily = daily.withColumn("drawdown", F.col("value") / highest - 1)
    figures = daily.groupBy(*key).agg(
        F.count(F.lit(1)).alias("days"),
        total_return_pct().alias("total_return_pct"),
        metrics.annualised_volatility_pct().alias("annualised_volatility_pct"),
        metrics.annualised_return_pct().alias("annualised_return_pct"),
        round_half_even(F.min("drawdown") * F.lit(100.0), 2).alias("max_drawdown_pct"),
        F.min("date").alias("first"),
        F.max("date").alias("last"),
    )
    spans = figures.join(watchlists.risk_free_of(lists), key)
    # Many watchlists share a benchmark and a span: its return is compounded once for each of these.
    asked = spans.select(F.struct("benchmark", "first", "last").alias("span"), F.col("benchmark").alias("ticker")).distinct()
    bench = watchlists.fan_out_join(asked, returns.where("daily_return IS NOT NULL").select("ticker", "date", "daily_return"))
    bench = bench.where(F.col("date").between(F.col("span.first"), F.col("span.last"))).groupBy("span").agg(total_return_pct().alias("benchmark_return_pct"))
    return spans.withColumn("span", F.struct("benchmark", "first", "last")).join(bench, "span", "left").select(
        *key, "days", "total_return_pct", "annualised_volatility_pct", "annualised_return_pct",
        metrics.sharpe_ratio("annualised_return_pct", "annualised_volatility_pct", F.col("risk_free")).alias("sharpe_ratio"),
        "max_drawdown_pct", "benchmark_return_pct",
    )
