"""Per-series window operators: returns, rebasing, drawdown and volatility.

A series is one ticker's bars in date order; windows count rows, never
calendar days.  Every function here is a ``DataFrame -> DataFrame``
transform over ``Window.partitionBy(*keys).orderBy("date")``, so a chain of
them plans as one exchange on the keys and one sort, with the window nodes
inside it.  Keys default to ``("ticker",)``; watchlist jobs add their id.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barflow import config
from barflow.functions.numeric import ratio_minus_one

KEYS = ("ticker",)


def series_window(keys: Sequence[str] = KEYS, order: str | Sequence[str] = "date") -> WindowSpec:
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order)


def running(keys: Sequence[str] = KEYS, order: str | Sequence[str] = "date") -> WindowSpec:
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def tail(n: int, keys: Sequence[str] = KEYS, order: str | Sequence[str] = "date") -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return series_window(keys, order).rowsBetween(-(n - 1), Window.currentRow)


def whole(keys: Sequence[str] = KEYS) -> WindowSpec:
    return Window.partitionBy(*keys)


def full_window(n: int, x: Column, agg: Column, keys: Sequence[str] = KEYS, order="date") -> Column:
    """``agg`` over the last ``n`` rows, NULL unless all ``n`` values of ``x`` are present."""
    w = tail(n, keys, order)
    return F.when(F.count(x).over(w) == n, agg.over(w))


def daily_return(keys: Sequence[str] = KEYS, order="date", close: str = "close") -> Column:
    """``close / previous close - 1``; NULL on the first bar or after a zero close."""
    return ratio_minus_one(F.col(close), F.lag(close).over(series_window(keys, order)))


def with_daily_return(df: DataFrame, keys: Sequence[str] = KEYS, out: str = "daily_return") -> DataFrame:
    return df.withColumn(out, daily_return(keys))


def with_cumulative_return(
    df: DataFrame, keys: Sequence[str] = KEYS, ret: str = "daily_return", out: str = "cumulative_return"
) -> DataFrame:
    """Running product of ``1 + r`` over the non-NULL returns, minus 1; NULL where r is NULL."""
    growth = F.product(F.lit(1.0) + F.col(ret)).over(running(keys))
    return df.withColumn(out, F.when(F.col(ret).isNotNull(), growth - F.lit(1.0)))


def with_rebased(df: DataFrame, keys: Sequence[str] = KEYS, base: float = 100.0, out: str = "rebased") -> DataFrame:
    """Close over the series' first close, times ``base``; NULL when the first close is 0."""
    first = F.first("close").over(running(keys))
    return df.withColumn(out, F.try_divide(F.col("close"), first) * F.lit(float(base)))


def with_drawdown(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Running peak close, and ``(close - peak) / peak`` (NULL when the peak is 0)."""
    peak = F.max("close").over(running(keys))
    return df.withColumn("peak", peak).withColumn(
        "drawdown", F.try_divide(F.col("close") - F.col("peak"), F.col("peak"))
    )


def with_running_max_drawdown(df: DataFrame, keys: Sequence[str] = KEYS, out: str = "max_drawdown") -> DataFrame:
    """Lowest drawdown so far; it never rises.  Needs :func:`with_drawdown` first."""
    return df.withColumn(out, F.min("drawdown").over(running(keys)))


def rolling_volatility(
    keys: Sequence[str] = KEYS,
    ret: str = "daily_return",
    window: int = config.VOLATILITY_WINDOW,
    periods: int = config.PERIODS_PER_YEAR,
) -> Column:
    """Sample deviation of the last ``window`` returns, annualised; NULL until all exist."""
    r = F.col(ret)
    return full_window(window, r, F.stddev_samp(r), keys) * F.lit(math.sqrt(periods))


def period_volatility(
    keys: Sequence[str] = KEYS, ret: str = "daily_return", periods: int = config.PERIODS_PER_YEAR
) -> Column:
    """Whole-series sample deviation of returns, annualised, repeated on every bar.

    It reads later bars, so it is unfit for backtests.
    """
    return F.stddev_samp(ret).over(whole(keys)) * F.lit(math.sqrt(periods))


def with_moving_averages(
    df: DataFrame, windows: Sequence[int] = config.SMA_WINDOWS, keys: Sequence[str] = KEYS, x: str = "close"
) -> DataFrame:
    """Simple moving averages of ``x`` over each window, NULL until the window is full.

    A sliding frame is re-aggregated row by row, which costs window-length
    work per bar.  Long windows instead take the difference of one running
    sum and its value ``n`` bars earlier: one pass whatever the windows.
    The running sum stays within a few ulps of the exact sum for series of
    daily bars, far below the precision of a price.  A window of equal values
    has exactly that value as its mean, so a price that stands still never
    lies above or below its average.  ``x`` must have no NULLs (clean bars
    always have a close).
    """
    w = series_window(keys)
    df = df.withColumns(
        {"_ma_sum": F.sum(x).over(running(keys)), "_ma_n": F.row_number().over(w)}
    )
    moved = F.when(F.lag(x).over(w).isNull() | (F.lag(x).over(w) != F.col(x)), F.col("_ma_n"))
    df = df.withColumn("_ma_moved", moved).withColumn("_ma_still", F.col("_ma_n") - F.max("_ma_moved").over(running(keys)) + 1)
    averages = {}
    for n in windows:
        before = F.coalesce(F.lag("_ma_sum", n).over(w), F.lit(0.0))
        averages[f"ma_{n}"] = F.when(F.col("_ma_still") >= n, F.col(x)).when(
            F.col("_ma_n") >= n, (F.col("_ma_sum") - before) / F.lit(float(n))
        )
    return df.withColumns(averages).drop("_ma_sum", "_ma_n", "_ma_moved", "_ma_still")


def with_bollinger(
    df: DataFrame,
    window: int = config.BOLLINGER_WINDOW,
    width: float = config.BOLLINGER_WIDTH,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Mean of the last ``window`` closes and ``width`` population deviations either side."""
    close = F.col("close")
    mid = full_window(window, close, F.avg(close), keys)
    sd = full_window(window, close, F.stddev_pop(close), keys)
    return (
        df.withColumn("bb_mid", mid)
        .withColumn("_bb_sd", sd)
        .withColumn("bb_upper", F.col("bb_mid") + F.lit(float(width)) * F.col("_bb_sd"))
        .withColumn("bb_lower", F.col("bb_mid") - F.lit(float(width)) * F.col("_bb_sd"))
        .drop("_bb_sd")
    )


def drawdown_episodes(bars: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each fall below a running peak, with its trough and the bar that recovered it.

    A bar whose close reaches the running peak starts a new segment; a
    segment with at least one bar below its peak is an episode.  The trough
    is the lowest close of the segment (the earliest, if repeated); the
    recovery is the first bar of the next segment, NULL while the fall is
    still open.  ``depth_pct`` is the trough's fall from the peak in percent,
    rounded half to even to 2 decimals.  Segments are numbered by a running
    count inside the ticker's window, so the whole report stays on the
    ticker partitioning.
    """
    from barflow.functions.numeric import round_half_even

    w = series_window(keys)
    df = bars.select(*keys, "date", "close")
    df = df.withColumn("_peak", F.max("close").over(running(keys)))
    df = df.withColumn("_bar", F.row_number().over(w))
    df = df.withColumn("_segment", F.sum((F.col("close") >= F.col("_peak")).cast("int")).over(running(keys)))
    segments = df.groupBy(*keys, "_segment").agg(
        F.min_by(F.struct("date", "close", "_bar"), "date").alias("start"),
        F.min_by(F.struct("date", "close", "_bar"), F.struct("close", "date")).alias("trough"),
        F.count_if(F.col("close") < F.col("_peak")).alias("_under"),
    )
    nxt = Window.partitionBy(*keys).orderBy("_segment")
    segments = segments.withColumn("_next", F.lead("start").over(nxt))
    return segments.where(F.col("_under") > 0).select(
        *keys,
        F.col("start.date").alias("peak_date"),
        F.col("start.close").alias("peak_close"),
        F.col("trough.date").alias("trough_date"),
        F.col("trough.close").alias("trough_close"),
        round_half_even(F.try_divide(F.col("trough.close"), F.col("start.close")) * F.lit(100.0) - F.lit(100.0), 2).alias(
            "depth_pct"
        ),
        F.col("_next.date").alias("recovery_date"),
        (F.col("trough._bar") - F.col("start._bar")).cast("bigint").alias("bars_to_trough"),
        (F.col("_next._bar") - F.col("start._bar")).cast("bigint").alias("bars_to_recovery"),
    )
