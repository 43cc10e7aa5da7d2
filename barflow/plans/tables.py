"""The published tables: prices, returns, technicals, risk, summary, correlation and anomalies.

Every per-bar table of stocks is a projection of one *enriched* frame that
carries all windows at once (returns, drawdown, volatility, moving
averages, Bollinger Bands, RSI and MACD).  Built that way the whole set
costs one exchange on ``ticker`` and two sorts, and the summary is a
``groupBy`` on the same partitioning.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow import config
from barflow.operators import correlation, indicators, metrics, series
from barflow.operators.cleaning import clean_bars

BAR_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume"]
RETURNS_COLUMNS = ["date", "ticker", "daily_return", "cumulative_return", "benchmark_return", "alpha"]
TECHNICALS_COLUMNS = [
    "date",
    "ticker",
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_hist",
    "bb_upper",
    "bb_mid",
    "bb_lower",
    "ma_50",
    "ma_200",
]
RISK_COLUMNS = ["date", "ticker", "rolling_volatility_30d", "annualised_volatility", "max_drawdown"]
SUMMARY_COLUMNS = [
    "ticker",
    "current_price",
    "return_1y_pct",
    "annualised_volatility_pct",
    "sharpe_ratio",
    "max_drawdown_pct",
    "current_rsi",
    "macd_signal",
    "signal_scorecard",
]
ANOMALY_COLUMNS = ["date", "ticker", "close", "daily_return_pct", "anomaly_type"]


def lookback(bars: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF, days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """Bars with ``as_of - days <= date < as_of``.

    Applied before any window so that no metric sees older history; the
    date bounds are literals, so the filter reaches the Parquet scan.
    """
    start = as_of - _dt.timedelta(days=days)
    return bars.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(as_of)))


def prices_table(raw: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Clean bars of the two-year lookback, every ticker, benchmark included."""
    return lookback(clean_bars(raw), as_of).select(*BAR_COLUMNS)


def stocks_of(prices: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK) -> DataFrame:
    return prices.where(F.col("ticker") != F.lit(benchmark))


def benchmark_returns(prices: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK) -> DataFrame:
    """The benchmark's own daily return on each of its dates."""
    bench = prices.where(F.col("ticker") == F.lit(benchmark)).select("ticker", "date", "close")
    return series.with_daily_return(bench).select("date", F.col("daily_return").alias("benchmark_return"))


def with_benchmark(stock_returns: DataFrame, prices: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK) -> DataFrame:
    """Attach the benchmark's return on the same date and the excess return over it.

    The benchmark side is a single series inside the lookback: at most one
    row per calendar day of it (731), whatever the data volume, so it is
    broadcast and the stock side is never shuffled for this join.
    """
    bench = F.broadcast(benchmark_returns(prices, benchmark))
    return stock_returns.join(bench, "date", "left").withColumn(
        "alpha", F.col("daily_return") - F.col("benchmark_return")
    )


def enriched_stocks(prices: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Every stock bar with all per-bar metrics, computed in one windowed pass; of the bars only ``close`` is needed."""
    df = stocks_of(prices, benchmark).select(*keys, *[c for c in BAR_COLUMNS if c in prices.columns and c not in keys])
    df = series.with_daily_return(df, keys)
    df = series.with_cumulative_return(df, keys)
    df = series.with_drawdown(df, keys)
    df = series.with_running_max_drawdown(df, keys)
    df = df.withColumns(
        {
            "rolling_volatility_30d": series.rolling_volatility(keys),
            "annualised_volatility": series.period_volatility(keys),
        }
    )
    df = series.with_moving_averages(df, keys=keys)
    df = series.with_bollinger(df, keys=keys)
    df = metrics.with_year_ago_close(df, keys)
    return indicators.with_technicals(df, keys)


def summary_inputs(prices: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Only the per-bar columns the summary reads: return, drawdown, year-ago close, ma_50, RSI and MACD."""
    df = stocks_of(prices, benchmark).select(*keys, "date", "close")
    df = series.with_daily_return(df, keys)
    df = series.with_drawdown(df, keys)
    df = series.with_moving_averages(df, windows=(50,), keys=keys)
    df = metrics.with_year_ago_close(df, keys)
    return indicators.with_technicals(df, keys)


def returns_table(prices: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK) -> DataFrame:
    stocks = stocks_of(prices, benchmark).select("ticker", "date", "close")
    stocks = series.with_cumulative_return(series.with_daily_return(stocks))
    return with_benchmark(stocks, prices, benchmark).select(*RETURNS_COLUMNS)


def returns_from_enriched(enriched: DataFrame, prices: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK) -> DataFrame:
    return with_benchmark(
        enriched.select("date", "ticker", "daily_return", "cumulative_return"), prices, benchmark
    ).select(*RETURNS_COLUMNS)


def technicals_table(prices: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK) -> DataFrame:
    df = stocks_of(prices, benchmark).select("ticker", "date", "close")
    df = series.with_moving_averages(df)
    df = series.with_bollinger(df)
    return indicators.with_technicals(df).select(*TECHNICALS_COLUMNS)


def risk_table(prices: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK) -> DataFrame:
    df = stocks_of(prices, benchmark).select("ticker", "date", "close")
    df = series.with_daily_return(df)
    df = series.with_running_max_drawdown(series.with_drawdown(df))
    return df.withColumns(
        {
            "rolling_volatility_30d": series.rolling_volatility(),
            "annualised_volatility": series.period_volatility(),
        }
    ).select(*RISK_COLUMNS)


def summary_table(
    prices: DataFrame,
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE,
    enriched: DataFrame | None = None,
) -> DataFrame:
    enriched = enriched if enriched is not None else summary_inputs(prices, benchmark)
    return metrics.summary_rows(enriched, risk_free).select(*SUMMARY_COLUMNS)


def anomalies_table(
    prices: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK, enriched: DataFrame | None = None
) -> DataFrame:
    """Anomalous stock sessions, ordered by date, then ticker."""
    if enriched is None:
        enriched = series.with_daily_return(stocks_of(prices, benchmark).select("ticker", "date", "close"))
    return metrics.anomalies(enriched.select("ticker", "date", "close", "daily_return")).select(
        *ANOMALY_COLUMNS
    ).orderBy("date", "ticker")


def correlation_table(
    prices: DataFrame,
    benchmark: str = config.DEFAULT_BENCHMARK,
    universe: Sequence[str] | None = None,
    fill: str = "forward",
) -> DataFrame:
    """Square matrix of return correlations: ``ticker``, then one column per universe stock.

    With no universe, every stock is in it.  Listwise deletion applies over
    the whole universe.  The long pairs are computed in blocks
    (:mod:`barflow.operators.correlation`); only the final pivot names one
    column per stock, as a heatmap table needs.
    """
    from barflow.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(prices.sparkSession)
    stocks = stocks_of(prices, benchmark)
    pairs = correlation.return_correlation(stocks, universe, fill)
    # Cut the lineage so that naming the columns and filling them read the
    # pairs once; the checkpoint goes to the session's shared folder.
    return correlation.to_matrix(pairs.checkpoint(eager=True), universe)
