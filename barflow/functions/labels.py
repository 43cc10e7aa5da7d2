"""Labels that turn indicator values into words for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barflow import config
from barflow.functions.numeric import col_of


def macd_trend(macd: Column | str = "macd", signal: Column | str = "macd_signal") -> Column:
    """'Bullish' when the MACD line is above its signal line, else 'Bearish'.

    A NULL on either side is not above, so warm-up bars read 'Bearish'.
    """
    return F.when(col_of(macd) > col_of(signal), F.lit("Bullish")).otherwise(F.lit("Bearish"))


def scorecard(
    rsi: Column | str = "rsi_14",
    macd: Column | str = "macd",
    signal: Column | str = "macd_signal",
    close: Column | str = "close",
    ma50: Column | str = "ma_50",
    buy_rsi: float = config.BUY_RSI,
    sell_rsi: float = config.SELL_RSI,
) -> Column:
    """BUY / SELL / HOLD from RSI, MACD against its signal, and close against ma_50.

    BUY needs an RSI below ``buy_rsi``, MACD above its signal and the close above
    the 50-bar average; SELL the mirror with ``sell_rsi``.  Any NULL comparison
    is false, so incomplete indicators give HOLD.
    """
    rsi, macd, signal, close, ma50 = map(col_of, (rsi, macd, signal, close, ma50))
    buy = (rsi < F.lit(buy_rsi)) & (macd > signal) & (close > ma50)
    sell = (rsi > F.lit(sell_rsi)) & (macd < signal) & (close < ma50)
    return F.when(buy, F.lit("BUY")).when(sell, F.lit("SELL")).otherwise(F.lit("HOLD"))


def rsi_zone(
    rsi: Column | str = "rsi_14",
    low: float = config.OVERSOLD_RSI,
    high: float = config.OVERBOUGHT_RSI,
) -> Column:
    """'oversold' below ``low``, 'overbought' above ``high``, else 'neutral'; NULL stays NULL."""
    rsi = col_of(rsi)
    return (
        F.when(rsi.isNull(), F.lit(None).cast("string"))
        .when(rsi < F.lit(low), F.lit("oversold"))
        .when(rsi > F.lit(high), F.lit("overbought"))
        .otherwise(F.lit("neutral"))
    )


def anomaly_type(ret: Column | str = "daily_return") -> Column:
    """'Large gain' for a positive return, 'Large drop' otherwise."""
    return F.when(col_of(ret) > 0, F.lit("Large gain")).otherwise(F.lit("Large drop"))


# Literal pieces removed from a vendor symbol to give its display name:
# the exchange suffix and the index caret.
DISPLAY_STRIP = (".NS", "^")


def display_ticker(ticker: Column | str = "ticker") -> Column:
    """Vendor symbol without the exchange suffix and index caret (literal, case-sensitive)."""
    out = col_of(ticker)
    for piece in DISPLAY_STRIP:
        out = F.replace(out, F.lit(piece), F.lit(""))
    return out
