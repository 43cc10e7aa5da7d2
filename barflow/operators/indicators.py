"""Technical indicators: exponential averages, RSI and MACD.

An exponential moving average is a recursion, ``e[t] = d * e[t-1] + a * x[t]``
with ``d = 1 - a``, and a window function cannot read its own previous
output.  It is computed here with plain window sums, staying inside the
JVM and inside the same ticker-partitioned plan as the other indicators:

* Let ``x0`` be the series' first non-NULL input and ``y = x - x0``; then
  ``e = x0 + f`` where ``f`` follows the same recursion on ``y`` from 0.  A
  flat series therefore gives exactly its own value.
* Bars are cut into blocks of ``B`` rows (``j`` is the row inside its block).
  Inside a block, ``z_j = a * d^j * sum_{m<=j} y_m * d^(-m)`` is a running sum
  over the (series, block) window, and ``f_j = z_j + d^(j+1) * carry`` where
  ``carry`` is the average at the end of the previous block.  It is folded from
  the last ``z`` of every earlier block, so a stalled series keeps the true
  ratio of its gains to its losses however small both have become.
* ``B`` is long enough that few blocks are needed, and short enough that the
  scaled terms ``d^(-m)`` stay far from overflow for every average that shares
  it.  The scale cancels in ``z``, so the absolute error stays near one ulp of
  the input's range.

Each series is one task, as for every per-ticker window; a series is at
most a few years of daily bars.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import config
from barflow.operators.series import KEYS, series_window

# A block spans about this many powers of e of the slowest average, and at most
# so many of the fastest that its scale factor is still comfortably inside a double.
_SPAN_LOG = 17 * math.log(10)
_MAX_SCALE_LOG = 600.0

BAR, BLOCK, IN_BLOCK = "_bar", "_blk", "_j"


def block_size(alphas: Sequence[float]) -> int:
    """Rows per block: long for the slowest average, with ``(1 - alpha)^-B`` finite for the fastest."""
    rates = [-math.log1p(-a) for a in alphas if a < 1.0]
    if not rates:
        return 1
    return max(1, min(math.ceil(_SPAN_LOG / min(rates)), int(_MAX_SCALE_LOG / max(rates))))


def with_bar_number(df: DataFrame, keys: Sequence[str] = KEYS, out: str = BAR) -> DataFrame:
    """Number the bars of each series from 1 in date order."""
    return df.withColumn(out, F.row_number().over(series_window(keys)))


def with_blocks(df: DataFrame, size: int, keys: Sequence[str] = KEYS) -> DataFrame:
    if BAR not in df.columns:
        df = with_bar_number(df, keys)
    zero_based = F.col(BAR) - F.lit(1)
    return df.withColumn(BLOCK, F.floor(zero_based / F.lit(size))).withColumn(
        IN_BLOCK, (zero_based % F.lit(size)).cast("int")
    )


def with_emas(
    df: DataFrame,
    specs: Sequence[tuple[str, float, str]],
    keys: Sequence[str] = KEYS,
    size: int | None = None,
) -> DataFrame:
    """Add one exponential average per ``(input column, alpha, output column)``.

    The value on an input's first non-NULL row is that input; leading NULLs
    are skipped and give NULL.  All averages share one block size, so they
    share one window partitioning and one sort.
    """
    size = size or block_size([a for _, a, _ in specs])
    if BLOCK not in df.columns:
        df = with_blocks(df, size, keys)
    order = [BLOCK, "date"]
    w_start = series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_block = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    w_before = series_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    j = F.col(IN_BLOCK)

    first = {out: F.first(F.col(x), ignorenulls=True).over(w_start) for x, _, out in specs}
    df = df.withColumns({f"{out}__x0": c for out, c in first.items()})

    sums = {}
    for x, alpha, out in specs:
        if alpha >= 1.0:
            continue
        d = 1.0 - alpha
        scaled = (F.col(x) - F.col(f"{out}__x0")) * F.pow(F.lit(1.0 / d), j)
        sums[f"{out}__z"] = F.lit(alpha) * F.pow(F.lit(d), j) * F.sum(scaled).over(w_block)
    df = df.withColumns(sums)

    # One value for each earlier block; a block without inputs adds nothing but still ages the others.
    ends = {
        f"{out}__c": F.collect_list(F.when(j == size - 1, F.coalesce(f"{out}__z", F.lit(0.0)))).over(w_before)
        for _, alpha, out in specs
        if alpha < 1.0
    }
    df = df.withColumns(ends)

    results = {}
    for x, alpha, out in specs:
        if alpha >= 1.0:
            results[out] = F.when(F.col(f"{out}__x0").isNotNull(), F.col(x))
            continue
        d = 1.0 - alpha
        aged = F.lit(d**size)
        carry = F.aggregate(f"{out}__c", F.lit(0.0), lambda before, end: before * aged + end)
        results[out] = F.col(f"{out}__x0") + F.col(f"{out}__z") + carry * F.pow(F.lit(d), j + F.lit(1))
    df = df.withColumns(results)
    temp = [c for _, _, out in specs for c in (f"{out}__x0", f"{out}__z", f"{out}__c")]
    return df.drop(*[c for c in temp if c in df.columns])


def with_ema(
    df: DataFrame,
    alpha: float = 2.0 / 13.0,
    min_periods: int = config.MACD_FAST,
    x: str = "close",
    out: str = "ema",
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Exponential average of ``x`` with smoothing ``alpha``, NULL before ``min_periods`` inputs."""
    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must lie in (0, 1]")
    df = with_emas(df, [(x, alpha, out)], keys)
    seen = F.count(F.col(x)).over(
        series_window(keys, [BLOCK, "date"]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.when(seen >= F.lit(min_periods), F.col(out)))


def rsi_inputs(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Gain and loss of each bar's close change; both 0 on the first bar."""
    change = F.col("close") - F.lag("close").over(series_window(keys))
    return df.withColumn("_change", change).withColumns(
        {
            "_gain": F.coalesce(F.greatest(F.col("_change"), F.lit(0.0)), F.lit(0.0)),
            "_loss": F.coalesce(F.greatest(-F.col("_change"), F.lit(0.0)), F.lit(0.0)),
        }
    ).drop("_change")


def rsi_from_averages(gain: str, loss: str, window: int) -> F.Column:
    """Relative strength index from smoothed gain and loss; 100 when the loss is 0."""
    g, lo = F.col(gain), F.col(loss)
    value = F.when(lo == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / lo)
    )
    return F.when(F.col(BAR) >= window, value)


def with_rsi(
    df: DataFrame, window: int = config.RSI_WINDOW, keys: Sequence[str] = KEYS, out: str = "rsi_14"
) -> DataFrame:
    """Wilder's RSI, smoothed with ``alpha = 1/window`` from the first bar; NULL before bar ``window``."""
    df = rsi_inputs(df, keys)
    alpha = 1.0 / window
    df = with_emas(df, [("_gain", alpha, "_g"), ("_loss", alpha, "_l")], keys)
    return df.withColumn(out, rsi_from_averages("_g", "_l", window)).drop("_gain", "_loss", "_g", "_l")


def with_macd(
    df: DataFrame,
    fast: int = config.MACD_FAST,
    slow: int = config.MACD_SLOW,
    signal: int = config.MACD_SIGNAL,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """MACD line, its signal line (started on the line's first bar) and the histogram."""
    a_fast, a_slow, a_sig = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (signal + 1)
    size = block_size([a_fast, a_slow, a_sig])
    df = with_emas(df, [("close", a_fast, "_ema_fast"), ("close", a_slow, "_ema_slow")], keys, size)
    df = df.withColumn(
        "macd", F.when(F.col(BAR) >= slow, F.col("_ema_fast") - F.col("_ema_slow"))
    )
    df = with_emas(df, [("macd", a_sig, "_signal")], keys, size)
    return (
        df.withColumn("macd_signal", F.when(F.col(BAR) >= slow + signal - 1, F.col("_signal")))
        .withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
        .drop("_ema_fast", "_ema_slow", "_signal")
    )


def with_technicals(
    df: DataFrame,
    keys: Sequence[str] = KEYS,
    rsi_window: int = config.RSI_WINDOW,
    fast: int = config.MACD_FAST,
    slow: int = config.MACD_SLOW,
    signal: int = config.MACD_SIGNAL,
) -> DataFrame:
    """RSI and MACD in one pass: all five averages share one block size and one sort."""
    a_rsi = 1.0 / rsi_window
    a_fast, a_slow, a_sig = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (signal + 1)
    size = block_size([a_rsi, a_fast, a_slow, a_sig])
    df = rsi_inputs(df, keys)
    df = with_blocks(df, size, keys)
    df = with_emas(
        df,
        [
            ("_gain", a_rsi, "_g"),
            ("_loss", a_rsi, "_l"),
            ("close", a_fast, "_ema_fast"),
            ("close", a_slow, "_ema_slow"),
        ],
        keys,
        size,
    )
    df = df.withColumn("rsi_14", rsi_from_averages("_g", "_l", rsi_window)).withColumn(
        "macd", F.when(F.col(BAR) >= slow, F.col("_ema_fast") - F.col("_ema_slow"))
    )
    df = with_emas(df, [("macd", a_sig, "_signal")], keys, size)
    return (
        df.withColumn("macd_signal", F.when(F.col(BAR) >= slow + signal - 1, F.col("_signal")))
        .withColumn("macd_hist", F.col("macd") - F.col("macd_signal"))
        .drop("_gain", "_loss", "_g", "_l", "_ema_fast", "_ema_slow", "_signal")
    )
