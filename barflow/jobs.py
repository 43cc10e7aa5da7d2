"""Runnable jobs: each reads the input tables from a data folder and returns its result.

Every job is ``job(spark, data_dir, **params) -> DataFrame`` with the
parameters defaulted to a daily refresh's values, and stays lazy: the
caller decides where the result goes.  ``data_dir`` holds the input tables
as ``<name>.parquet``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import config
from barflow.functions import labels
from barflow.functions.numeric import round_half_even
from barflow.operators import adjustments, alerts, cleaning, correlation, history, indicators, metrics, portfolio, reports, series, signals, watchlists
from barflow.plans import commentary, dated, tables, watchlist_tables
from barflow.sources import tables as src
from barflow.sources import vendor


def _prices(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    return tables.prices_table(src.read_bar_loads(spark, data_dir), as_of)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_bars(src.read_bar_loads(spark, data_dir))


# Ingest and data quality -----------------------------------------------------


def _publish_new(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``df`` as a new version of ``name`` under ``root`` and return the written rows."""
    from barflow.plans import publish

    version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    publish.publish(df, root, name, version)
    return publish.read_published(spark, root, name, version, schema=df.schema)


def clean_bars(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One current bar per (ticker, date) from every raw delivery, written as the bars table.

    Each run publishes a new version of ``bars`` under ``root`` (by default a
    folder of this input under the shared folder) and returns it.
    """
    raw = src.read_bar_loads(spark, data_dir)
    root = root or _work_root(spark, "bars", raw)
    return _publish_new(spark, cleaning.clean_bars(raw), root, "bars")


def rejected_bar_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The raw rows the clean bars leave out, with the reason, written apart as ``quarantine``."""
    raw = src.read_bar_loads(spark, data_dir)
    root = root or _work_root(spark, "bars", raw)
    return _publish_new(spark, cleaning.rejected_bar_rows(raw), root, "quarantine")


def load_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers and sessions delivered more than once inside one load."""
    return cleaning.load_duplicate_keys(src.read_bar_loads(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose close was revised between deliveries."""
    return cleaning.bar_revisions(src.read_bar_loads(spark, data_dir))


def bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each bar with the time over which it was the current one."""
    return history.bar_history(src.read_bar_loads(spark, data_dir))


def rescaled_bars(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The current bars on one price scale, splits and dividends before ``as_of`` included."""
    return adjustments.rescaled_bars(*_with_actions(spark, data_dir), as_of)


def repaired_bars(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Bars without zero closes, gaps in their fields or swapped high and low, on one price scale."""
    return adjustments.repaired_bars(*_with_actions(spark, data_dir), as_of)


def revision_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each revised close was rescaled by a split or dividend, or corrected."""
    return adjustments.revision_causes(*_with_actions(spark, data_dir))


def _with_actions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return src.read_bar_loads(spark, data_dir), src.read_load_runs(spark, data_dir), src.read_corporate_actions(spark, data_dir)


def reload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges to request again: the sessions each ticker lacks between its bars."""
    return cleaning.reload_plan(src.read_bar_loads(spark, data_dir))


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load attempt's delivered rows against its requested sessions."""
    return cleaning.load_run_audit(src.read_load_runs(spark, data_dir), src.read_bar_loads(spark, data_dir))


def vendor_frames_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor's wide frame as long bars per request; fails if no symbol yields a bar."""
    return vendor.require_rows(vendor.bars_from_wide(src.read_vendor_frames(spark, data_dir)))


def combined_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loader and vendor bars appended into one table of deliveries."""
    vendor_bars = vendor.bars_from_wide(src.read_vendor_frames(spark, data_dir))
    return cleaning.combined_deliveries(src.read_bar_loads(spark, data_dir), vendor_bars)


def vendor_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor closes that disagree with the current clean close."""
    frames = src.read_vendor_frames(spark, data_dir)
    # A frame has one column per symbol, so the list is short and the filter reaches the scan.
    symbols = [vendor.symbol_for_column(c) for c in frames.columns if c not in vendor.KEY_COLUMNS]
    raw = src.read_bar_loads(spark, data_dir).where(F.col("ticker").isin(symbols))
    return cleaning.vendor_price_mismatches(vendor.bars_from_wide(frames), cleaning.clean_bars(raw))


# Published tables --------------------------------------------------------------


def prices_table(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Clean bars of the lookback, every ticker."""
    return _prices(spark, data_dir, as_of)


def returns_table(
    spark: SparkSession, data_dir: str, benchmark: str = config.DEFAULT_BENCHMARK,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Stock returns with the benchmark's return and the excess over it."""
    return tables.returns_table(_prices(spark, data_dir, as_of=as_of), benchmark)


def technicals_table(
    spark: SparkSession, data_dir: str, benchmark: str = config.DEFAULT_BENCHMARK,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """RSI, MACD, Bollinger Bands and moving averages per stock bar."""
    return tables.technicals_table(_prices(spark, data_dir, as_of=as_of), benchmark)


def risk_table(
    spark: SparkSession, data_dir: str, benchmark: str = config.DEFAULT_BENCHMARK,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Rolling and whole-period volatility and the running worst drawdown per stock bar."""
    return tables.risk_table(_prices(spark, data_dir, as_of=as_of), benchmark)


def summary_table(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE, as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """One scorecard row per stock."""
    return tables.summary_table(_prices(spark, data_dir, as_of=as_of), benchmark, risk_free)


def correlation_table(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = config.DEFAULT_BENCHMARK,
    universe: Sequence[str] | None = None, as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Square return-correlation matrix of the universe's stocks."""
    return tables.correlation_table(_prices(spark, data_dir, as_of=as_of), benchmark, universe)


def anomalies_table(
    spark: SparkSession, data_dir: str, benchmark: str = config.DEFAULT_BENCHMARK,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Stock sessions with a return beyond two standard deviations."""
    return tables.anomalies_table(_prices(spark, data_dir, as_of=as_of), benchmark)


# Series ------------------------------------------------------------------------


def _all_series(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    return _prices(spark, data_dir, as_of=as_of).select("ticker", "date", "close")


def daily_returns(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Close-to-close return of every ticker's bars."""
    return series.with_daily_return(_all_series(spark, data_dir, as_of)).select("date", "ticker", "close", "daily_return")


def cumulative_returns(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Compounded return since each ticker's first bar."""
    df = series.with_cumulative_return(series.with_daily_return(_all_series(spark, data_dir, as_of)))
    return df.select("date", "ticker", "cumulative_return")


def rebased_prices(
    spark: SparkSession, data_dir: str, base: float = 100.0, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """Every ticker's close rebased to ``base`` at its first bar."""
    return series.with_rebased(_all_series(spark, data_dir, as_of), base=base).select("date", "ticker", "rebased")


def moving_averages(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """50- and 200-bar simple moving averages of the close."""
    return series.with_moving_averages(_all_series(spark, data_dir, as_of)).select("date", "ticker", "ma_50", "ma_200")


def bollinger_bands(
    spark: SparkSession, data_dir: str, window: int = config.BOLLINGER_WINDOW, width: float = config.BOLLINGER_WIDTH,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Bollinger Bands of the close."""
    df = series.with_bollinger(_all_series(spark, data_dir, as_of), window, width)
    return df.select("date", "ticker", "bb_upper", "bb_mid", "bb_lower")


def ema_series(
    spark: SparkSession, data_dir: str, alpha: float = 2.0 / 13.0, min_periods: int = config.MACD_FAST,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Exponential moving average of the close."""
    df = indicators.with_ema(_all_series(spark, data_dir, as_of), alpha, min_periods)
    return df.select("date", "ticker", "ema")


def rsi_series(
    spark: SparkSession, data_dir: str, window: int = config.RSI_WINDOW, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """Wilder RSI of the close."""
    return indicators.with_rsi(_all_series(spark, data_dir, as_of), window).select("date", "ticker", "rsi_14")


def macd_series(
    spark: SparkSession, data_dir: str, fast: int = config.MACD_FAST, slow: int = config.MACD_SLOW,
    signal: int = config.MACD_SIGNAL, as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """MACD line, signal line and histogram."""
    return indicators.with_macd(_all_series(spark, data_dir, as_of), fast, slow, signal).select(
        "date", "ticker", "macd", "macd_signal", "macd_hist"
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, window: int = config.VOLATILITY_WINDOW, periods: int = config.PERIODS_PER_YEAR,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Annualised rolling volatility of daily returns."""
    df = series.with_daily_return(_all_series(spark, data_dir, as_of))
    return df.select(
        "date", "ticker", series.rolling_volatility(window=window, periods=periods).alias("rolling_volatility")
    )


def period_volatility(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Whole-period annualised volatility on every bar."""
    df = series.with_daily_return(_all_series(spark, data_dir, as_of))
    return df.select("date", "ticker", series.period_volatility().alias("annualised_volatility"))


def drawdown_series(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Running peak close and the drawdown from it."""
    return series.with_drawdown(_all_series(spark, data_dir, as_of)).select("date", "ticker", "peak", "drawdown")


def running_max_drawdown(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Worst drawdown so far, bar by bar."""
    df = series.with_running_max_drawdown(series.with_drawdown(_all_series(spark, data_dir, as_of)))
    return df.select("date", "ticker", "max_drawdown")


def drawdown_episodes(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Every fall below a running peak per ticker: peak, trough, depth and recovery."""
    return series.drawdown_episodes(_all_series(spark, data_dir, as_of))


def monthly_returns(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Compounded return per ticker and calendar month."""
    return metrics.monthly_returns(series.with_daily_return(_all_series(spark, data_dir, as_of)))


# Per-ticker figures ---------------------------------------------------------------


def latest_prices(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Latest close per ticker."""
    return metrics.latest_prices(_all_series(spark, data_dir, as_of))


def trailing_1y_return(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """One-year return per ticker, from the close 251 bars before the last."""
    return metrics.trailing_return(_all_series(spark, data_dir, as_of))


def max_drawdown_pct(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Worst peak-to-trough fall per ticker."""
    return metrics.max_drawdown_pct(series.with_drawdown(_all_series(spark, data_dir, as_of)))


def _stock_returns(
    spark: SparkSession, data_dir: str, benchmark: str, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    stocks = tables.stocks_of(_prices(spark, data_dir, as_of=as_of), benchmark).select("ticker", "date", "close")
    return series.with_daily_return(stocks)


def risk_return(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE, as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Volatility, mean return and Sharpe ratio per stock."""
    return metrics.risk_return(_stock_returns(spark, data_dir, benchmark, as_of=as_of), risk_free)


def sharpe_ranking(
    spark: SparkSession,
    data_dir: str,
    top: int | None = None,
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE, as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Stocks ranked by Sharpe ratio, best first."""
    points = metrics.risk_return(_stock_returns(spark, data_dir, benchmark, as_of=as_of), risk_free)
    return metrics.sharpe_ranking(points.select("ticker", "sharpe_ratio"), top)


def latest_indicators(
    spark: SparkSession, data_dir: str, benchmark: str = config.DEFAULT_BENCHMARK,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """RSI, MACD, signal line and 50-bar average on each stock's last bar."""
    prices = _prices(spark, data_dir, as_of=as_of)
    df = tables.stocks_of(prices, benchmark).select("ticker", "date", "close")
    df = indicators.with_technicals(series.with_moving_averages(df, windows=(50,)))
    last = df.groupBy("ticker").agg(
        metrics.last_bar(["date", "close", "rsi_14", "macd", "macd_signal", "ma_50"]).alias("l")
    )
    return last.select(
        "ticker",
        F.col("l.date").alias("last_date"),
        F.col("l.close").alias("close"),
        F.col("l.rsi_14").alias("rsi_14"),
        round_half_even("l.rsi_14", 1).alias("current_rsi"),
        F.col("l.macd").alias("macd"),
        F.col("l.macd_signal").alias("macd_signal"),
        F.col("l.ma_50").alias("ma_50"),
    )


def rolling_beta(
    spark: SparkSession, data_dir: str, window: int = 60, benchmark: str = config.DEFAULT_BENCHMARK,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Rolling beta of each stock's daily returns against the benchmark's."""
    returns = tables.returns_table(_prices(spark, data_dir, as_of=as_of), benchmark)
    return metrics.rolling_beta(returns, window)


def benchmark_coverage(
    spark: SparkSession, data_dir: str, benchmark: str = config.DEFAULT_BENCHMARK,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Per stock, the sessions on which the benchmark has no bar."""
    return metrics.benchmark_coverage(_prices(spark, data_dir, as_of=as_of), benchmark)


def anomaly_monthly_counts(
    spark: SparkSession, data_dir: str, benchmark: str = config.DEFAULT_BENCHMARK,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Anomaly markers per stock, calendar month and type."""
    found = tables.anomalies_table(_prices(spark, data_dir, as_of=as_of), benchmark)
    return found.groupBy("ticker", F.trunc("date", "month").alias("month"), "anomaly_type").agg(
        F.count(F.lit(1)).alias("anomalies")
    )


# Correlation -------------------------------------------------------------------------


def close_grid(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """Date-by-ticker closes on the union calendar, gaps NULL; ``tickers`` None means every ticker."""
    return correlation.close_grid(_prices(spark, data_dir, as_of=as_of), tickers)


def aligned_returns(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None, fill: str = "forward",
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Returns on the common calendar, listwise complete; ``tickers`` None means every ticker, indices included."""
    return correlation.aligned_returns(_prices(spark, data_dir, as_of=as_of), tickers, fill)


def return_correlation(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None, fill: str = "forward",
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Pairwise return correlations of a ticker set, as long rows; ``tickers`` None means every ticker."""
    return correlation.return_correlation(_prices(spark, data_dir, as_of=as_of), tickers, fill)


def universe_correlation(
    spark: SparkSession, data_dir: str, benchmark: str = config.DEFAULT_BENCHMARK, fill: str = "forward",
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Pairwise return correlations between all stocks; every pair has a row, even if the stocks share no date."""
    stocks = tables.stocks_of(_prices(spark, data_dir, as_of=as_of), benchmark)
    return correlation.return_correlation(stocks, None, fill, every=stocks.select("ticker").distinct())


# Reports -------------------------------------------------------------------------------


def list_tickers(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Distinct tickers of the published prices."""
    return reports.list_tickers(_prices(spark, data_dir, as_of=as_of))


def display_tickers(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Short display names of the tickers."""
    return reports.display_tickers(reports.list_tickers(_prices(spark, data_dir, as_of=as_of)))


def kpi_table(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """KPI cards: price, one-year return and scorecard per stock."""
    return reports.kpi_table(tables.summary_table(_prices(spark, data_dir, as_of=as_of)))


def band_series(
    spark: SparkSession, data_dir: str, ticker: str | None = None, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """One stock's bands and moving averages over time.

    Without a ticker the chart shows the first stock of the picker (the
    smallest symbol), as a dashboard opens on its first entry.
    """
    prices = _prices(spark, data_dir, as_of=as_of)
    if ticker is None:
        ticker = prices.where(F.col("ticker") != config.DEFAULT_BENCHMARK).agg(F.min("ticker")).first()[0]
    chosen = prices.where(F.col("ticker") == ticker)
    return reports.band_series(tables.technicals_table(chosen), ticker)


def technicals_date_slice(
    spark: SparkSession,
    data_dir: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """Technicals inside an inclusive date range, computed from the full lookback.

    The default range is the last 90 days before ``as_of``.
    """
    end = end or as_of - _dt.timedelta(days=1)
    start = start or as_of - _dt.timedelta(days=90)
    return reports.date_slice(tables.technicals_table(_prices(spark, data_dir, as_of)), start, end)


def signal_history(
    spark: SparkSession, data_dir: str, buy_rsi: float = config.BUY_RSI, sell_rsi: float = config.SELL_RSI,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """MACD trend and scorecard on every stock bar."""
    prices = _prices(spark, data_dir, as_of=as_of)
    df = tables.stocks_of(prices).select("ticker", "date", "close")
    df = indicators.with_technicals(series.with_moving_averages(df, windows=(50,)))
    return df.select(
        "date",
        "ticker",
        labels.macd_trend().alias("macd_trend"),
        labels.scorecard(buy_rsi=buy_rsi, sell_rsi=sell_rsi).alias("scorecard"),
    )


def rsi_zones(
    spark: SparkSession, data_dir: str, low: float = config.OVERSOLD_RSI, high: float = config.OVERBOUGHT_RSI,
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """RSI labelled oversold, neutral or overbought."""
    return reports.rsi_zones(indicators.with_rsi(_all_series(spark, data_dir, as_of)), low, high)


def signal_forward_returns(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (5, 20, 60), as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """How stocks did after each scorecard, MACD trend and RSI zone."""
    df = tables.stocks_of(_prices(spark, data_dir, as_of=as_of)).select("ticker", "date", "close")
    df = indicators.with_technicals(series.with_moving_averages(df, windows=(50,)))
    bars = df.select(
        "ticker", "date", "close",
        labels.scorecard().alias("scorecard"), labels.macd_trend().alias("macd_trend"), labels.rsi_zone().alias("rsi_zone"),
    )
    return signals.signal_forward_returns(bars, horizons)


def signal_backtest(
    spark: SparkSession, data_dir: str, benchmark: str = config.DEFAULT_BENCHMARK, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """What trading each stock by the dashboard's signals would have earned, on repaired bars."""
    prices = tables.lookback(repaired_bars(spark, data_dir, as_of), as_of)
    df = tables.stocks_of(prices, benchmark).select("ticker", "date", "close")
    df = indicators.with_technicals(series.with_moving_averages(df, windows=(50,)))
    return signals.signal_backtest(df.select(
        "ticker", "date", "close", labels.scorecard().alias("scorecard"), labels.macd_trend().alias("macd_trend"), labels.rsi_zone().alias("rsi_zone")))


def metric_lines(
    spark: SparkSession, data_dir: str, currency: str = config.DEFAULT_CURRENCY, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """One formatted text line per summary row."""
    return reports.metric_lines(tables.summary_table(_prices(spark, data_dir, as_of=as_of)), currency)


# Watchlists ------------------------------------------------------------------------------


def _watch(spark: SparkSession, data_dir: str):
    return src.read_watchlists(spark, data_dir), src.read_watchlist_members(spark, data_dir)


def watchlist_bars(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Each watchlist's stock and benchmark bars."""
    wl, wm = _watch(spark, data_dir)
    return watchlists.watchlist_bars(_prices(spark, data_dir, as_of=as_of), wl, wm)


def member_ticker_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each typed member ticker resolves and whether it has bars."""
    return watchlists.member_ticker_check(src.read_watchlist_members(spark, data_dir), _clean(spark, data_dir))


def ticker_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of_ts: _dt.datetime = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc),
    max_age_hours: float = config.MAX_AGE_HOURS,
) -> DataFrame:
    """When each watchlist ticker was last loaded, and whether that is stale."""
    wl, wm = _watch(spark, data_dir)
    return watchlists.ticker_freshness(src.read_bar_loads(spark, data_dir), wl, wm, as_of_ts, max_age_hours)


def ingest_report(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Bars per watchlist ticker plus a total per watchlist."""
    wl, wm = _watch(spark, data_dir)
    return watchlists.ingest_report(_prices(spark, data_dir, as_of=as_of), wl, wm)


def watchlist_summary(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The scorecard of each watchlist's stocks, in display order, at the watchlist's own rate."""
    return watchlist_tables.summary(tables.summary_inputs(_prices(spark, data_dir, as_of=as_of), benchmark=""), *_watch(spark, data_dir))


def watchlist_sharpe_ranking(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Each watchlist's stocks ranked by Sharpe ratio at the watchlist's own rate."""
    wl, wm = _watch(spark, data_dir)
    returns = series.with_daily_return(_all_series(spark, data_dir, as_of))
    per_ticker = returns.groupBy("ticker").agg(
        metrics.annualised_volatility_pct().alias("annualised_volatility_pct"),
        metrics.annualised_return_pct().alias("annualised_return_pct"),
    )
    rows = watchlists.members(wm).join(watchlists.risk_free_of(wl), "watchlist_id").join(per_ticker, "ticker")
    points = rows.select(
        "watchlist_id",
        "ticker",
        "annualised_volatility_pct",
        "annualised_return_pct",
        metrics.sharpe_ratio("annualised_return_pct", "annualised_volatility_pct", F.col("risk_free")).alias(
            "sharpe_ratio"
        ),
    )
    return metrics.sharpe_ranking(points, partition=["watchlist_id"])


def watchlist_correlation(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Return correlations among each watchlist's stocks, listwise per watchlist."""
    return watchlist_tables.correlations(_all_series(spark, data_dir, as_of), src.read_watchlist_members(spark, data_dir))


def watchlist_portfolio_report(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Return, risk and drawdown of each watchlist as one equally weighted portfolio."""
    returns = series.with_daily_return(_all_series(spark, data_dir, as_of))
    return portfolio.watchlist_portfolio_report(returns, *_watch(spark, data_dir))


def watchlist_rebased_overview(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Each watchlist's stocks and benchmark rebased to 100 at their first bar."""
    wl, wm = _watch(spark, data_dir)
    rebased = series.with_rebased(_all_series(spark, data_dir, as_of)).select("ticker", "date", "rebased")
    targets = watchlists.watchlist_tickers(wl, wm)
    return watchlists.fan_out_join(targets, rebased).select(
        "watchlist_id", "ticker", "date", "rebased", "is_benchmark"
    )


def _against_benchmarks(spark: SparkSession, data_dir: str, as_of: _dt.date) -> tuple[DataFrame, DataFrame]:
    """Watchlist members with their benchmark, and the returns of each distinct (ticker, benchmark) next to each other."""
    wl, wm = _watch(spark, data_dir)
    returns = series.with_daily_return(_all_series(spark, data_dir, as_of)).select("ticker", "date", "daily_return")
    pairs = (
        watchlists.members(wm)
        .join(wl.select("watchlist_id", "benchmark"), "watchlist_id")
        .select("watchlist_id", "ticker", "benchmark")
    )
    distinct_pairs = pairs.select("ticker", "benchmark").distinct()
    bench = returns.join(wl.select(F.col("benchmark").alias("ticker")).distinct(), "ticker", "left_semi").select(
        F.col("ticker").alias("benchmark"), "date", F.col("daily_return").alias("benchmark_return")
    )
    return pairs, returns.join(distinct_pairs, "ticker").join(bench, ["benchmark", "date"], "left")


def watchlist_rolling_beta(
    spark: SparkSession, data_dir: str, window: int = 60, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """Rolling beta of each watchlist stock against the watchlist's own benchmark, on the dates both have a return."""
    pairs, returns = _against_benchmarks(spark, data_dir, as_of)
    common = returns.where("daily_return IS NOT NULL AND benchmark_return IS NOT NULL")
    pair = F.struct("ticker", "benchmark").alias("pair")
    betas = metrics.rolling_beta(common, window, keys=["ticker", "benchmark"]).select(pair, "date", "beta")
    return watchlists.fan_out_join(pairs.select("watchlist_id", pair), betas, "pair").select(
        "watchlist_id", "pair.ticker", "date", "beta"
    )


def watchlist_alpha_stats(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Each watchlist stock against the watchlist's benchmark: days, mean excess return, win share.

    Alphas are computed once per distinct (stock, benchmark) pair, not per
    watchlist, and then joined to the members.
    """
    pairs, returns = _against_benchmarks(spark, data_dir, as_of)
    alphas = returns.withColumn("alpha", F.col("daily_return") - F.col("benchmark_return"))
    stats = alphas.groupBy("ticker", "benchmark").agg(
        F.count("alpha").alias("alpha_days"),
        F.avg("alpha").alias("mean_alpha"),
        (F.count_if(F.col("alpha") > 0) / F.count("alpha")).alias("win_share"),
    )
    return pairs.join(stats, ["ticker", "benchmark"]).select(
        "watchlist_id",
        "ticker",
        "alpha_days",
        "mean_alpha",
        F.when(F.col("alpha_days") > 0, F.col("win_share")).alias("win_share"),
    )


def watchlist_digests(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """One text digest per watchlist, its stocks' lines in display order."""
    wl, _ = _watch(spark, data_dir)
    summary = watchlist_summary(spark, data_dir, as_of=as_of)
    lines = summary.join(wl.select("watchlist_id", "currency_symbol"), "watchlist_id").select(
        "watchlist_id", "position", "ticker", reports.metric_line(F.col("currency_symbol")).alias("line")
    )
    return reports.digests(lines)


def commentary_requests(spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """One language-model request per watchlist digest."""
    return reports.commentary_requests(watchlist_digests(spark, data_dir, as_of=as_of), as_of)


# Refresh, storage and streams ------------------------------------------------------------


# Layout of the folders the writing jobs keep; a new layout never reads an older one's state.
STATE_LAYOUT = 7


def _work_root(spark: SparkSession, job: str, raw: DataFrame) -> str:
    """A folder of this job for this input under the session's shared folder."""
    from barflow.plans.refresh import input_fingerprint
    from barflow.session import shared_dir

    return f"{shared_dir(spark).rstrip('/')}/barflow/layout-{STATE_LAYOUT}/{job}/{input_fingerprint(raw)}"


def _params(as_of, benchmark, risk_free, universe):
    from barflow.config import RefreshParams

    return RefreshParams(as_of, benchmark, risk_free, tuple(universe) if universe else None)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date = config.DEFAULT_AS_OF,
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE,
    universe: Sequence[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Publish the seven tables and report each one's row count.

    ``root`` is where the tables are published; by default a folder of this
    input under the session's shared folder (``spark.checkpoint.dir``).
    """
    from barflow.plans import refresh

    raw = src.read_bar_loads(spark, data_dir)
    root = root or _work_root(spark, "refresh", raw)
    return refresh.refresh(spark, raw, root, _params(as_of, benchmark, risk_free, universe))


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    since: _dt.datetime = _dt.datetime(2025, 12, 1, tzinfo=_dt.timezone.utc),
    as_of: _dt.date = config.DEFAULT_AS_OF,
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE,
    universe: Sequence[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Publish the seven tables as known at ``since``, bring them up to date, and report whose closes that changed.

    With a ``root`` that is up to date already, only loads that arrived since are taken in.
    """
    from barflow.plans import incremental

    raw = src.read_bar_loads(spark, data_dir)
    root = root or f"{_work_root(spark, 'incremental', raw)}/{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    params = _params(as_of, benchmark, risk_free, universe)
    incremental.refresh(spark, raw, root, params, until=since)
    return incremental.changed_tickers(incremental.refresh(spark, raw, root, params))


def watchlist_refresh(
    spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Publish the seven tables of every watchlist and report each one's row count, zero included."""
    raw = src.read_bar_loads(spark, data_dir)
    root = root or _work_root(spark, "watchlists", raw)
    version = f"as_of={as_of.isoformat()}-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    return watchlist_tables.refresh(tables.prices_table(raw, as_of), *_watch(spark, data_dir), root, version)


def summary_backfill(
    spark: SparkSession,
    data_dir: str,
    start: _dt.date = _dt.date(2025, 1, 1),
    end: _dt.date = config.DEFAULT_AS_OF,
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE,
    root: str | None = None,
) -> DataFrame:
    """The daily summary of each past session with ``start <= as_of < end``, stored by date.

    A date that is run again replaces its former summary; other dates stay.
    """
    raw = src.read_bar_loads(spark, data_dir)
    root = root or _work_root(spark, "summaries", raw)
    bars = cleaning.clean_bars(raw.where((F.col("date") >= F.lit(start - _dt.timedelta(days=config.LOOKBACK_DAYS))) & (F.col("date") < F.lit(end))))
    dates = history.sessions(bars, start, end)
    rows = history.summary_backfill(bars, dates, benchmark, risk_free)
    dated.replace_dates(rows, root, "summaries", dates)
    return dated.read_dates(spark, root, "summaries", rows.schema, dates)


def signal_alerts(spark: SparkSession, data_dir: str, benchmark: str = config.DEFAULT_BENCHMARK, root: str | None = None) -> DataFrame:
    """Every change of a stock's signals at the load that brought it, each stored once."""
    raw = src.read_bar_loads(spark, data_dir)
    root = f"{root or _work_root(spark, 'alerts', raw)}/{_params(config.DEFAULT_AS_OF, benchmark, 0.0, None).tag()}"
    found = alerts.signal_alerts(raw, benchmark).withColumn(dated.DATE, F.to_date("loaded_at"))
    return dated.store_new(found, root, "signal_alerts", ["loaded_at", "load_id", "ticker"]).drop(dated.DATE)


def market_commentary_offline(
    spark: SparkSession, data_dir: str, as_of: _dt.date = config.DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Store each watchlist's commentary request for ``as_of``; replies come from outside (:mod:`barflow.plans.commentary`)."""
    root = root or _work_root(spark, "commentary", src.read_bar_loads(spark, data_dir))
    digests = watchlist_digests(spark, data_dir, as_of=as_of)
    commentary.store_requests(reports.commentary_requests(digests, as_of, "digest"), root, as_of)
    return commentary.stored(spark, root, as_of)


def refresh_restart(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.date = config.DEFAULT_AS_OF,
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE,
    universe: Sequence[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Resume the refresh published under ``root``, then check that running it again changes nothing.

    Whatever an earlier, stopped run left behind is completed; the second
    run must find every table published and report the same counts.
    """
    from barflow.plans import publish, refresh

    raw = src.read_bar_loads(spark, data_dir)
    root = root or _work_root(spark, "refresh", raw)
    params = _params(as_of, benchmark, risk_free, universe)
    first = sorted(refresh.refresh(spark, raw, root, params).collect())
    entries = publish.catalog(spark, root).count()
    second = refresh.refresh(spark, raw, root, params)
    if sorted(second.collect()) != first or publish.catalog(spark, root).count() != entries:
        raise RuntimeError("rerunning the refresh with unchanged input changed the published tables")
    return second


def export_bars_csv(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """Write the lookback bars as CSV with a header and return the rows read back.

    Each export is a new version under ``target``; readers take the latest
    (:func:`barflow.sources.csv_files.read_bars_csv`).
    """
    from barflow.sources import csv_files

    prices = _prices(spark, data_dir, as_of)
    target = target or _work_root(spark, "export", src.read_bar_loads(spark, data_dir))
    csv_files.write_bars_csv(prices, target)
    return csv_files.read_bars_csv(spark, target).orderBy("ticker", "date")


def merge_bar_loads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge every load not merged yet into the stored bars table and return the table."""
    from barflow.plans import merge

    raw = src.read_bar_loads(spark, data_dir)
    root = root or _work_root(spark, "merge", raw)
    merge.merge_loads(spark, raw, root)
    return merge.stored_bars(spark, root)


def _stream(spark: SparkSession, data_dir: str, root: str | None, name: str, params: dict) -> DataFrame:
    from barflow.streaming import bars as stream

    # State depends on the parameters, so each set of them has its own.
    state = "-".join(str(params[k]) for k in sorted(params)).replace("^", "")
    root = root or f"{_work_root(spark, 'stream', src.read_bar_loads(spark, data_dir))}/{state}"
    source, files = stream.table_source(spark, data_dir, "bar_loads.parquet")
    stream.run_until_caught_up(spark, source, root, files=files, **params)
    return stream.current(spark, root, name)


def stream_bar_loads(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """Stream the raw deliveries into the stored bars table and return it once caught up."""
    from barflow.streaming import bars as stream

    return _stream(spark, data_dir, root, stream.STORED, {"as_of": as_of})


def stream_bar_loads_partial(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    stop_at: _dt.datetime = _dt.datetime(2025, 9, 1, tzinfo=_dt.timezone.utc),
    as_of: _dt.date = config.DEFAULT_AS_OF,
) -> DataFrame:
    """The stored bars of a delivery stream that was stopped at a load time and resumed, at both moments.

    The stream takes in what was loaded before ``stop_at`` and stops.  Started
    again, it goes on from its saved progress with everything else.
    """
    from barflow.plans import publish
    from barflow.streaming import bars as stream

    root = root or f"{_work_root(spark, 'stream', src.read_bar_loads(spark, data_dir))}/stopped-{stop_at:%Y%m%dT%H%M%S}-{as_of}"
    source, files = stream.table_source(spark, data_dir, "bar_loads.parquet")
    if publish.entry(spark, root, "bars_at_stop") is None:
        stream.run_until_caught_up(spark, source, root, files=files, as_of=as_of, until=stop_at)
        publish.publish(stream.current(spark, root, stream.STORED), root, "bars_at_stop", f"{stop_at:%Y%m%dT%H%M%S}")
    stream.release(spark, root, as_of)
    stream.run_until_caught_up(spark, source, root, files=files, as_of=as_of)
    stages = {"stopped": publish.read_published(spark, root, "bars_at_stop", schema=src.BARS_SCHEMA), "final": stream.current(spark, root, stream.STORED)}
    stopped, final = (bars.select(F.lit(stage).alias("stage"), *tables.BAR_COLUMNS) for stage, bars in stages.items())
    return stopped.unionByName(final)


def stream_daily_returns(
    spark: SparkSession, data_dir: str, root: str | None = None, as_of: _dt.date = config.DEFAULT_AS_OF
) -> DataFrame:
    """Daily returns maintained by the delivery stream, over the whole stored history."""
    from barflow.streaming import bars as stream

    return _stream(spark, data_dir, root, stream.RETURNS, {"as_of": as_of})


def stream_latest_summary(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: _dt.date = config.DEFAULT_AS_OF,
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE,
) -> DataFrame:
    """The summary scorecard maintained by the delivery stream."""
    from barflow.streaming import bars as stream

    return _stream(spark, data_dir, root, stream.SUMMARY, {"as_of": as_of, "benchmark": benchmark, "risk_free": risk_free})
