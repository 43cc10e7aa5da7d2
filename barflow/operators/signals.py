"""How stocks did after each of the dashboard's signals, and what trading by them would have earned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SIGNALS = {
    "scorecard": ["BUY", "HOLD", "SELL"],
    "macd_trend": ["Bullish", "Bearish"],
    "rsi_zone": ["oversold", "neutral", "overbought"],
}

# The labels on which each rule buys and sells.
RULES = {"scorecard": ("BUY", "SELL"), "macd_trend": ("Bullish", "Bearish"), "rsi_zone": ("oversold", "overbought")}


def signal_forward_returns(bars: DataFrame, horizons: Sequence[int] = (5, 20, 60), first_bar: int = 50) -> DataFrame:
    """Number, mean and share of gains of the returns over the next bars, per signal and horizon.

    ``bars`` holds ticker, date, close and one column per indicator of
    ``SIGNALS``.  A stock's bars before number ``first_bar`` are warm-up.  A bar
    with a close of 0 or too few later bars has no forward return.  Signals
    that never occur have a row too.

    Bars are first summed per combination of signals, of which there are few.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    close = F.col("close")
    ahead = [F.when(close != 0, F.lead(close, h).over(by_date) / close - 1).alias(f"r{h}") for h in horizons]
    returns = bars.select(*SIGNALS, F.row_number().over(by_date).alias("bar"), *ahead).where(F.col("bar") >= first_bar)
    sums = [F.struct(F.lit(h).alias("horizon"), F.count(f"r{h}").alias("n"), F.coalesce(F.sum(f"r{h}"), F.lit(0.0)).alias("total"),
                     F.count_if(F.col(f"r{h}") > 0).alias("wins")) for h in horizons]
    found = returns.groupBy(*SIGNALS).agg(F.array(*sums).alias("sums")).select(*SIGNALS, F.inline("sums"))
    named = F.array(*[F.struct(F.lit(i).alias("indicator"), F.col(i).alias("signal")) for i in SIGNALS])
    found = found.select(F.inline(named), "horizon", "n", "total", "wins")
    names = [(i, s, h, 0, 0.0, 0) for i, signals in SIGNALS.items() for s in signals for h in horizons]
    possible = bars.sparkSession.createDataFrame(names, "indicator string, signal string, horizon int, n bigint, total double, wins bigint")
    totals = found.where("signal IS NOT NULL").unionByName(possible).groupBy("indicator", "signal", "horizon").agg(
        F.sum("n").alias("signals"), F.sum("total").alias("total"), F.sum("wins").alias("wins")
    )
    return totals.select(
        "indicator", "signal", "horizon", "signals",
        F.try_divide("total", "signals").alias("mean_return"),
        F.try_divide("wins", "signals").alias("win_share"),
    )


def signal_backtest(bars: DataFrame, first_bar: int = 50) -> DataFrame:
    """What buying and selling each stock by each rule of ``RULES`` would have earned, next to holding it.

    ``bars`` is as for :func:`signal_forward_returns`, with closes above 0.
    Signals count from bar number ``first_bar`` on, returns from the bar after
    it.  A signal is known at its bar's close, so it decides from the next bar
    on.  Stocks without a bar after the warm-up have no row.

    The rules' copies of a bar stay in its ticker's partition, so all windows
    share one shuffle.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    bars = bars.select("ticker", "date", *RULES, F.row_number().over(by_date).alias("bar"), (F.col("close") / F.lag("close").over(by_date)).alias("growth"))
    wanted = [F.struct(F.lit(rule).alias("rule"), F.when(F.col(rule) == buy, True).when(F.col(rule) == sell, False).alias("buy"))
              for rule, (buy, sell) in RULES.items()]
    by_rule = Window.partitionBy("ticker", "rule").orderBy("date")
    before, so_far = (by_rule.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    held = bars.where(F.col("bar") >= first_bar).select("ticker", "date", "bar", "growth", F.inline(F.array(*wanted)))
    held = held.withColumn("held", F.coalesce(F.last("buy", ignorenulls=True).over(before), F.lit(False)))
    held = held.withColumn("bought", F.col("held") & ~F.lag("held", 1, False).over(by_rule)).where(F.col("bar") > first_bar)
    values = {"rule": F.product(F.when(F.col("held"), F.col("growth")).otherwise(1.0)), "stock": F.product("growth")}
    valued = held.withColumns({f"{name}_value": value.over(so_far) for name, value in values.items()})
    fall = {f"{name}_fall": F.col(f"{name}_value") / F.greatest(F.lit(1.0), F.max(f"{name}_value").over(so_far)) - 1 for name in values}
    return valued.withColumns(fall).groupBy("rule", "ticker").agg(
        F.count_if("held").alias("bars_held"),
        F.count_if("bought").alias("trades"),
        *[(F.max_by(f"{name}_value", "date") - 1).alias(f"{name}_return") for name in values],
        *[F.min(f"{name}_fall").alias(f"{name}_drawdown") for name in values],
    )
