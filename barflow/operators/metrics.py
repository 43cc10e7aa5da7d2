"""Per-ticker figures: latest values, one-year return, risk and return, rankings and anomalies.

These read an already windowed bar frame (see :mod:`barflow.plans.tables`)
and reduce it with one ``groupBy`` on the series keys.  Because the windowed
frame is already hash-partitioned on those keys, the reduction adds no
exchange.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow import config
from barflow.functions.labels import anomaly_type, macd_trend, scorecard
from barflow.functions.numeric import ratio_minus_one, round_half_even
from barflow.operators.series import KEYS, series_window

SQRT_PERIODS = math.sqrt(config.PERIODS_PER_YEAR)


def annualised_volatility_pct(ret: str = "daily_return") -> Column:
    """Aggregate: sample deviation of returns, annualised, in percent, to 2 decimals."""
    return round_half_even(F.stddev_samp(ret) * F.lit(SQRT_PERIODS) * F.lit(100.0), 2)


def annualised_return_pct(ret: str = "daily_return") -> Column:
    """Aggregate: mean return times the periods per year, in percent, to 2 decimals."""
    return round_half_even(
        F.avg(ret) * F.lit(float(config.PERIODS_PER_YEAR)) * F.lit(100.0), 2
    )


def sharpe_ratio(ret_pct: Column | str, vol_pct: Column | str, risk_free: Column | float) -> Column:
    """``(A/100 - rf) / (V/100)`` from the rounded inputs, to 2 decimals; NULL when V is 0 or NULL."""
    a = F.col(ret_pct) if isinstance(ret_pct, str) else ret_pct
    v = F.col(vol_pct) if isinstance(vol_pct, str) else vol_pct
    rf = risk_free if isinstance(risk_free, Column) else F.lit(float(risk_free))
    return round_half_even(F.try_divide(a / F.lit(100.0) - rf, v / F.lit(100.0)), 2)


def last_bar(fields: Sequence[str]) -> Column:
    """Aggregate: the named fields of the series' latest bar, as a struct."""
    return F.max_by(F.struct(*[F.col(f) for f in fields]), F.col("date"))


def latest_prices(bars: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Latest date and its close, rounded to 2 decimals, per series."""
    return bars.groupBy(*keys).agg(F.max_by(F.struct("date", "close"), "date").alias("last")).select(
        *keys,
        F.col("last.date").alias("last_date"),
        round_half_even("last.close", 2).alias("current_price"),
    )


def with_year_ago_close(df: DataFrame, keys: Sequence[str] = KEYS, steps: int = config.ONE_YEAR_STEPS) -> DataFrame:
    """The close ``steps`` bars earlier, NULL on the first ``steps`` bars."""
    return df.withColumn("_close_year_ago", F.lag("close", steps).over(series_window(keys)))


def one_year_return_pct(last_close: Column, year_ago: Column) -> Column:
    return round_half_even(ratio_minus_one(last_close, year_ago) * F.lit(100.0), 2)


def trailing_return(bars: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Return over the last 251 steps, in percent, to 2 decimals; NULL below 252 bars."""
    return (
        with_year_ago_close(bars, keys)
        .groupBy(*keys)
        .agg(last_bar(["close", "_close_year_ago"]).alias("last"))
        .select(
            *keys,
            one_year_return_pct(F.col("last.close"), F.col("last._close_year_ago")).alias(
                "return_1y_pct"
            ),
        )
    )


def risk_return(
    returns: DataFrame, risk_free: Column | float = config.DEFAULT_RISK_FREE, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Volatility, mean return and Sharpe ratio per series, from a frame with ``daily_return``.

    ``risk_free`` may be a column (such as a watchlist's own rate) that is
    constant within a series.
    """
    extra = [] if not isinstance(risk_free, Column) else [F.first(risk_free).alias("_rf")]
    agg = returns.groupBy(*keys).agg(
        annualised_volatility_pct().alias("annualised_volatility_pct"),
        annualised_return_pct().alias("annualised_return_pct"),
        *extra,
    )
    rf = F.col("_rf") if extra else risk_free
    return agg.select(
        *keys,
        "annualised_volatility_pct",
        "annualised_return_pct",
        sharpe_ratio("annualised_return_pct", "annualised_volatility_pct", rf).alias("sharpe_ratio"),
    )


def max_drawdown_pct(drawdowns: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Lowest drawdown per series, in percent, to 2 decimals."""
    return drawdowns.groupBy(*keys).agg(
        round_half_even(F.min("drawdown") * F.lit(100.0), 2).alias("max_drawdown_pct")
    )


def sharpe_rank(partition: Sequence[str] = ()) -> Column:
    """1 + the number of strictly higher ratios; NULL ratios share the last rank."""
    w = Window.partitionBy(*partition).orderBy(F.col("sharpe_ratio").desc_nulls_last())
    return F.rank().over(w).cast("bigint")


def sharpe_ranking(points: DataFrame, top: int | None = None, partition: Sequence[str] = ()) -> DataFrame:
    """Rank by Sharpe ratio, best first; ``top`` keeps ranks up to k, ties at the edge included.

    With a ``partition`` (such as a watchlist) the rank is a window per
    partition.  Over the whole universe stocks are counted per distinct ratio:
    ratios have two decimals, so there are few, and only these counts are
    ordered in one task.
    """
    cols = [*partition, "ticker", *[c for c in points.columns if c not in (*partition, "ticker")]]
    points = points.select(*cols)
    if partition:
        ranked = points.withColumn("rank", sharpe_rank(partition))
    else:
        better = Window.orderBy(F.col("sharpe_ratio").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
        ranks = points.groupBy("sharpe_ratio").agg(F.count(F.lit(1)).alias("_stocks")).select(
            F.col("sharpe_ratio").alias("_ratio"), (F.coalesce(F.sum("_stocks").over(better), F.lit(0)) + 1).alias("rank")
        )
        ranked = points.join(ranks, F.col("sharpe_ratio").eqNullSafe(F.col("_ratio"))).drop("_ratio")
    return ranked.where(F.col("rank") <= top) if top is not None else ranked


def summary_rows(enriched: DataFrame, risk_free: Column | float, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per series with the summary scorecard, from the fully windowed bar frame."""
    last_fields = ["close", "_close_year_ago", "rsi_14", "macd", "macd_signal", "ma_50"]
    extra = [] if not isinstance(risk_free, Column) else [F.first(risk_free).alias("_rf")]
    agg = enriched.groupBy(*keys).agg(
        last_bar(last_fields).alias("last"),
        annualised_volatility_pct().alias("annualised_volatility_pct"),
        annualised_return_pct().alias("_ret_pct"),
        F.min("drawdown").alias("_min_drawdown"),
        *extra,
    )
    rf = F.col("_rf") if extra else risk_free
    return agg.select(
        *keys,
        round_half_even("last.close", 2).alias("current_price"),
        one_year_return_pct(F.col("last.close"), F.col("last._close_year_ago")).alias("return_1y_pct"),
        "annualised_volatility_pct",
        sharpe_ratio("_ret_pct", "annualised_volatility_pct", rf).alias("sharpe_ratio"),
        round_half_even(F.col("_min_drawdown") * F.lit(100.0), 2).alias("max_drawdown_pct"),
        round_half_even("last.rsi_14", 1).alias("current_rsi"),
        macd_trend("last.macd", "last.macd_signal").alias("macd_signal"),
        scorecard("last.rsi_14", "last.macd", "last.macd_signal", "last.close", "last.ma_50").alias(
            "signal_scorecard"
        ),
    )


def anomalies(
    returns: DataFrame, sigmas: float = config.ANOMALY_SIGMAS, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Bars whose return exceeds ``sigmas`` whole-series sample deviations, centred on zero.

    The deviation uses later bars too, so the flags are unfit for backtests.
    """
    sd = F.stddev_samp("daily_return").over(Window.partitionBy(*keys))
    r = F.col("daily_return")
    return (
        returns.withColumn("_sd", sd)
        .where(r.isNotNull() & (F.abs(r) > F.lit(float(sigmas)) * F.col("_sd")))
        .select(
            "date",
            *keys,
            "close",
            round_half_even(r * F.lit(100.0), 2).alias("daily_return_pct"),
            anomaly_type(r).alias("anomaly_type"),
        )
    )


def monthly_returns(returns: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Compounded return per series and calendar month; NULL for a month without returns."""
    return returns.groupBy(*keys, F.trunc("date", "month").alias("month")).agg(
        (F.product(F.lit(1.0) + F.col("daily_return")) - F.lit(1.0)).alias("_m"),
        F.count("daily_return").alias("_n"),
    ).select(*keys, "month", F.when(F.col("_n") > 0, F.col("_m")).alias("monthly_return"))


def benchmark_coverage(prices: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK) -> DataFrame:
    """Per stock: bars, bars on dates the benchmark lacks, and the covered share in percent.

    The benchmark side is one series inside the lookback, at most one row
    per calendar day of it, so it is broadcast.
    """
    bench_dates = prices.where(F.col("ticker") == benchmark).select("date", F.lit(True).alias("_has"))
    stocks = prices.where(F.col("ticker") != benchmark).select("ticker", "date")
    joined = stocks.join(F.broadcast(bench_dates), "date", "left")
    return joined.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("_has").isNull()).alias("without_benchmark"),
    ).select(
        "ticker",
        "bars",
        "without_benchmark",
        ((F.col("bars") - F.col("without_benchmark")) / F.col("bars") * F.lit(100.0)).alias(
            "coverage_pct"
        ),
    )


def rolling_beta(returns: DataFrame, window: int = 60, keys: Sequence[str] = KEYS) -> DataFrame:
    """Beta of ``daily_return`` on ``benchmark_return`` over the last ``window`` bars.

    Only bars where both returns exist count, and only they have a value; it
    is NULL until there are ``window`` of them, and when the benchmark did
    not move over the window.
    """
    both = F.col("daily_return").isNotNull() & F.col("benchmark_return").isNotNull()
    r = F.when(both, F.col("daily_return"))
    b = F.when(both, F.col("benchmark_return"))
    w = Window.partitionBy(*keys, both).orderBy("date").rowsBetween(-(window - 1), Window.currentRow)
    beta = F.try_divide(F.covar_samp(r, b).over(w), F.var_samp(b).over(w))
    return returns.select(
        "date", *keys, F.when(F.count(r).over(w) == window, beta).alias("beta")
    )
