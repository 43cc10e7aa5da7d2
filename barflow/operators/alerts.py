"""Changes of a stock's signals, judged at each load by the bars that had arrived by then."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow import config
from barflow.functions import labels
from barflow.operators.cleaning import has_close

LOAD = ("loaded_at", "load_id")
LABELS = ("macd_trend", "rsi_zone", "scorecard")
LEAST_BARS = 50
# Loads of one ticker whose indicators advance together; bounds the memory of a long history.
TOGETHER = 256


def close_versions(raw: DataFrame) -> DataFrame:
    """(ticker, date, loaded_at, load_id, close) of each load that gave a session its first or another close."""
    closes = raw.where(has_close()).groupBy("ticker", "date", *LOAD).agg(F.max("close").alias("close"))
    by_load = Window.partitionBy("ticker", "date").orderBy(*LOAD)
    changed = ~F.lag("close").over(by_load).eqNullSafe(F.col("close"))
    return closes.withColumn("changed", changed).where("changed").drop("changed")


def _known_closes(load: np.ndarray, day: np.ndarray, close: np.ndarray, days: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Loads that brought a later session than any before, the number of each one's last session, and all closes known then.

    The versions are in load order.  A session that had not arrived is NaN.
    """
    newest = np.maximum.accumulate(day)
    ends = np.flatnonzero(np.append(load[1:] != load[:-1], True))  # the last version of each load
    later = np.append(True, newest[ends][1:] > newest[ends][:-1])
    ends = ends[later]
    now, done = np.full(days, np.nan), 0
    for first in range(0, len(ends), TOGETHER):
        part = ends[first : first + TOGETHER]
        known = np.empty((len(part), days))
        for row, end in enumerate(part):
            now[day[done : end + 1]] = close[done : end + 1]  # of several versions the last one stays
            known[row], done = now, end + 1
        yield part, newest[part], known


def _average(alpha: float, before: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The next exponential average; one that stands still stays exactly where it is."""
    return np.where(before == x, x, (1 - alpha) * before + alpha * x)


def _last_indicators(known: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Number of bars and the last bar's indicators of each row of closes, from its session number ``first`` on."""
    rows = len(known)
    number = np.zeros(rows, int)
    last, gain, loss, fast, slow, signal = (np.zeros(rows) for _ in range(6))
    fast_alpha, slow_alpha, signal_alpha = (2.0 / (span + 1) for span in (config.MACD_FAST, config.MACD_SLOW, config.MACD_SIGNAL))
    for t in range(first.min(initial=0), known.shape[1]):
        own = np.flatnonzero(~np.isnan(known[:, t]) & (first <= t))
        x, new = known[own, t], number[own] == 0
        step = np.where(new, 0.0, x - last[own])
        gain[own] = _average(1.0 / config.RSI_WINDOW, gain[own], np.maximum(step, 0))
        loss[own] = _average(1.0 / config.RSI_WINDOW, loss[own], np.maximum(-step, 0))
        fast[own] = np.where(new, x, _average(fast_alpha, fast[own], x))
        slow[own] = np.where(new, x, _average(slow_alpha, slow[own], x))
        macd = fast[own] - slow[own]
        signal[own] = np.where(number[own] < config.MACD_SLOW, macd, _average(signal_alpha, signal[own], macd))
        last[own], number[own] = x, number[own] + 1
    # The average's distance from the last close is exactly 0 for a price that stands still.
    recent = [row[start:][~np.isnan(row[start:])][-LEAST_BARS:] for row, start in zip(known, first)]
    average = last + np.array([(x - x[-1]).mean() for x in recent])
    with np.errstate(invalid="ignore", divide="ignore"):
        rsi = np.where(loss == 0, 100.0, 100 - 100 / (1 + gain / loss))
    return {"bars": number, "close": last, "rsi_14": rsi, "macd": fast - slow, "macd_signal": signal, "ma_50": average}


def signal_alerts(raw: DataFrame, benchmark: str = config.DEFAULT_BENCHMARK, days: int = config.LOOKBACK_DAYS) -> DataFrame:
    """One row per load and stock whose MACD trend, RSI zone or scorecard differs from the stock's labels before.

    A stock is labelled when a load brings a later session than any before,
    by its bars of the ``days`` days up to that session as they were known
    after that load.  With fewer than 50 of them it is not labelled.  The
    first labelling gives no alert, and later loads never change one.

    A task sees one ticker's changed closes only, however often they were delivered.
    """
    def labelled(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([*LOAD, "date"])
        dates, day = np.unique(frame["date"].to_numpy("datetime64[D]"), return_inverse=True)
        load = frame.groupby([*LOAD], sort=False).ngroup().to_numpy()
        found = []
        for at, newest, known in _known_closes(load, day, frame["close"].to_numpy(float), len(dates)):
            first = np.searchsorted(dates, dates[newest] - np.timedelta64(days, "D"), "right")
            rows = frame.iloc[at][["ticker", *LOAD]].assign(date=dates[newest].astype(object), **_last_indicators(known, first))
            found.append(rows[rows["bars"] >= LEAST_BARS])
        return pd.concat(found)

    figures = ("close", "rsi_14", "macd", "macd_signal", "ma_50")
    schema = "ticker string, loaded_at timestamp, load_id bigint, date date, bars bigint, " + ", ".join(f"{c} double" for c in figures)
    rows = close_versions(raw.where(F.col("ticker") != benchmark)).groupBy("ticker").applyInPandas(labelled, schema)
    found = rows.select(*LOAD, "ticker", "date", labels.macd_trend().alias("macd_trend"), labels.rsi_zone().alias("rsi_zone"), labels.scorecard().alias("scorecard"))
    by_load = Window.partitionBy("ticker").orderBy(*LOAD)
    found = found.withColumns({f"previous_{c}": F.lag(c).over(by_load) for c in LABELS})
    differs = F.lit(False)
    for c in LABELS:
        differs = differs | (F.col(c) != F.col(f"previous_{c}"))
    return found.where(differs).select(*LOAD, "ticker", "date", *[x for c in LABELS for x in (c, f"previous_{c}")])
