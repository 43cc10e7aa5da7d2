"""The bars as they were known at any past time, and as summaries of any past session."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import config
from barflow.functions.labels import macd_trend, scorecard
from barflow.functions.numeric import round_half_even
from barflow.operators import metrics
from barflow.operators.cleaning import KEY, PICK_ORDER, has_close, to_bars

BAR_FIELDS = ("open", "high", "low", "close", "volume")


def bar_history(raw: DataFrame) -> DataFrame:
    """Every version of each bar with the stretch of load time over which it was the current one.

    The latest delivery wins, so the deliveries of one load time decide what
    is current from then on; neighbouring versions with equal values are one.
    ``valid_to`` is NULL for the version that still holds.  A state of the
    past is read with ``valid_from <= t and (valid_to is null or valid_to > t)``.

    Deliveries of one load time are combined before the shuffle; the window
    then sees one row for each load time of a ticker's session.
    """
    pick = F.max(F.struct(*PICK_ORDER[1:])).alias("w")
    winners = raw.where(has_close()).groupBy(*KEY, "loaded_at").agg(pick)
    bars = winners.select(*KEY, F.col("loaded_at").alias("valid_from"), *[F.col(f"w.{c}").alias(c) for c in BAR_FIELDS])
    bars = to_bars(bars, "valid_from")
    by_time = Window.partitionBy(*KEY).orderBy("valid_from")
    values = F.struct(*BAR_FIELDS)
    # The first version has nothing before it; its close is never NULL.
    changed = ~F.lag(values).over(by_time).eqNullSafe(values)
    versions = bars.withColumn("changed", changed).where("changed")
    return versions.select(*KEY, "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), *BAR_FIELDS)


def _ema(alpha: float, before: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The next exponential average; one that stands still stays exactly where it is."""
    return np.where(before == x, x, (1 - alpha) * before + alpha * x)


def _restarted(date: np.ndarray, close: np.ndarray, as_of: np.ndarray, days: int) -> dict[str, np.ndarray]:
    """Summary figures of one series for each day of ``as_of``, all starting anew at the first bar of its lookback.

    The lookbacks overlap, so all of them advance together, bar by bar: each
    bar is added to the averages, the peak and the worst fall of every lookback
    that holds it.
    """
    first, end = np.searchsorted(date, as_of - np.timedelta64(days, "D")), np.searchsorted(date, as_of)
    held = np.flatnonzero(first < end)
    first, end = first[held], end[held]
    state = {k: np.zeros(len(held)) for k in ("fast", "slow", "signal", "gain", "loss", "peak", "fall")}
    alpha = lambda span: 2.0 / (span + 1)
    for t in range(first.min(initial=0), end.max(initial=0)):
        own = slice(np.searchsorted(end, t, "right"), np.searchsorted(first, t, "right"))
        number = t - first[own]  # bars before this one
        new, x = number == 0, close[t]
        s = {k: v[own] for k, v in state.items()}
        step = np.where(new, 0.0, x - close[t - 1]) if t else np.zeros(len(new))
        for name, value in (("gain", np.maximum(step, 0)), ("loss", np.maximum(-step, 0))):
            state[name][own] = np.where(new, 0.0, _ema(1.0 / config.RSI_WINDOW, s[name], value))
        fast = np.where(new, x, _ema(alpha(config.MACD_FAST), s["fast"], x))
        slow = np.where(new, x, _ema(alpha(config.MACD_SLOW), s["slow"], x))
        begins = number == config.MACD_SLOW - 1
        state["signal"][own] = np.where(number < config.MACD_SLOW - 1, np.nan, np.where(begins, fast - slow, _ema(alpha(config.MACD_SIGNAL), s["signal"], fast - slow)))
        state["fast"][own], state["slow"][own] = fast, slow
        peak = np.where(new, x, np.maximum(s["peak"], x))
        state["peak"][own] = peak
        with np.errstate(invalid="ignore", divide="ignore"):
            state["fall"][own] = np.fmin(np.where(new, np.nan, s["fall"]), np.where(peak == 0, np.nan, (x - peak) / peak))
    size = end - first
    with np.errstate(invalid="ignore", divide="ignore"):
        returns = np.append(np.nan, np.where(close[:-1] == 0, np.nan, close[1:] / close[:-1] - 1))
    there = ~np.isnan(returns)
    mean, spread = np.full(len(held), np.nan), np.full(len(held), np.nan)
    for k, (a, b) in enumerate(zip(first.tolist(), end.tolist())):
        r = returns[a + 1 : b][there[a + 1 : b]]
        if len(r):
            mean[k] = r.mean()
        if len(r) > 1:
            spread[k] = r.std(ddof=1)
    sums = np.concatenate([[0.0], np.cumsum(close - close[0])]) if len(close) else np.zeros(1)
    moved = np.concatenate([[0], np.cumsum(np.append(True, close[1:] != close[:-1]))]) if len(close) else np.zeros(1, int)
    window = 50
    start = np.maximum(end - window, 0)
    average = close[0] + (sums[end] - sums[start]) / window if len(held) else np.zeros(0)
    average = np.where(moved[end] == moved[np.minimum(start + 1, end)], close[end - 1], average)  # a price that stands still is its own average
    enough = lambda bars, x: np.where(size >= bars, x, np.nan)
    with np.errstate(invalid="ignore", divide="ignore"):
        rsi = np.where(state["loss"] == 0, 100.0, 100 - 100 / (1 + state["gain"] / state["loss"]))
    year_ago = close[np.maximum(end - 1 - config.ONE_YEAR_STEPS, 0)]
    return {
        "as_of": as_of[held], "close": close[end - 1], "year_ago": enough(config.ONE_YEAR_STEPS + 1, year_ago), "mean_return": mean, "spread": spread,
        "drawdown": state["fall"], "rsi_14": enough(config.RSI_WINDOW, rsi), "macd": enough(config.MACD_SLOW, state["fast"] - state["slow"]),
        "macd_signal": enough(config.MACD_SLOW + config.MACD_SIGNAL - 1, state["signal"]), "ma_50": enough(window, average),
    }


_FIGURES = ("close", "year_ago", "mean_return", "spread", "drawdown", "rsi_14", "macd", "macd_signal", "ma_50")


def sessions(bars: DataFrame, start: _dt.date, end: _dt.date) -> list[_dt.date]:
    """The dates with ``start <= date < end`` on which any ticker has a bar; never more than the calendar has."""
    inside = bars.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    return sorted(r["date"] for r in inside.select("date").distinct().collect())


def summary_backfill(
    bars: DataFrame,
    dates: Sequence[_dt.date],
    benchmark: str = config.DEFAULT_BENCHMARK,
    risk_free: float = config.DEFAULT_RISK_FREE,
    days: int = config.LOOKBACK_DAYS,
) -> DataFrame:
    """The summary of every stock as of each of ``dates``, which are in order.

    Each as-of date has its own lookback of ``days`` that ends before it, and
    every figure starts at the first bar inside.  No row depends on bars of its
    as-of date or later.  One task reads a ticker's bars once for all dates.
    """
    every = np.array(dates, "datetime64[D]")

    def every_date(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("date")
        found = _restarted(frame["date"].to_numpy("datetime64[D]"), frame["close"].to_numpy(float), every, days)
        result = pd.DataFrame({"ticker": frame["ticker"].iloc[0], **found})
        return result.assign(as_of=found["as_of"].astype(object))[["as_of", "ticker", *_FIGURES]]

    schema = "as_of date, ticker string, " + ", ".join(f"{c} double" for c in _FIGURES)
    rows = bars.where(F.col("ticker") != benchmark).select("ticker", "date", "close").groupBy("ticker").applyInPandas(every_date, schema)
    rows = rows.select("as_of", "ticker", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in _FIGURES])
    volatility = round_half_even(F.col("spread") * F.lit(metrics.SQRT_PERIODS) * F.lit(100.0), 2)
    mean = round_half_even(F.col("mean_return") * F.lit(float(config.PERIODS_PER_YEAR)) * F.lit(100.0), 2)
    return rows.select(
        "as_of",
        "ticker",
        round_half_even("close", 2).alias("current_price"),
        metrics.one_year_return_pct(F.col("close"), F.col("year_ago")).alias("return_1y_pct"),
        volatility.alias("annualised_volatility_pct"),
        metrics.sharpe_ratio(mean, volatility, risk_free).alias("sharpe_ratio"),
        round_half_even(F.col("drawdown") * F.lit(100.0), 2).alias("max_drawdown_pct"),
        round_half_even("rsi_14", 1).alias("current_rsi"),
        macd_trend().alias("macd_signal"),
        scorecard().alias("signal_scorecard"),
    )
