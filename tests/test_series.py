"""Hand-made price series with known answers: warm-up edges, flat series, both scorecard branches."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barflow.functions.numeric import round_half_even
from barflow.operators import indicators, series
from barflow.plans import tables
from tests.conftest import series_rows

SERIES = {
    "TINY": [100, 110, 99, 99, 118.8],
    "FLAT": [100] * 260,
    "UP": [100 + i for i in range(260)],
    "SPIKE": [100] * 20 + [120] * 20 + [90] * 20,
    "BUY": [200] * 60 + [90] * 10 + [100] * 40,
    "SELL": [100] * 60 + [210] * 10 + [200] * 40,
}


@pytest.fixture(scope="module")
def prices(spark):
    rows = [r for name, closes in SERIES.items() for r in series_rows(name, closes)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    return df.select(
        "date", "ticker", F.col("close").alias("open"), "close", F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("low"), F.lit(1).cast("bigint").alias("volume"),
    ).select(*tables.BAR_COLUMNS)


@pytest.fixture(scope="module")
def summary(prices):
    return {r["ticker"]: r.asDict() for r in tables.summary_table(prices).collect()}


@pytest.fixture(scope="module")
def technicals(prices):
    df = tables.technicals_table(prices).toPandas()
    return df.sort_values(["ticker", "date"])


EXPECTED_SUMMARY = {
    "TINY": (118.8, None, 204.94, 6.12, -10.0, None, "Bearish", "HOLD"),
    "FLAT": (100.0, 0.0, 0.0, None, 0.0, 100.0, "Bearish", "HOLD"),
    "UP": (359.0, 232.41, 2.99, 39.7, 0.0, 100.0, None, "HOLD"),
    "SPIKE": (90.0, None, 66.72, -0.41, -25.0, 13.2, "Bullish", "HOLD"),
    "BUY": (100.0, None, 85.47, -1.26, -55.0, 16.0, "Bullish", "BUY"),
    "SELL": (200.0, None, 167.48, 1.42, -4.76, 84.0, "Bearish", "SELL"),
}
SUMMARY_FIELDS = (
    "current_price", "return_1y_pct", "annualised_volatility_pct", "sharpe_ratio",
    "max_drawdown_pct", "current_rsi", "macd_signal", "signal_scorecard",
)


@pytest.mark.parametrize("ticker", sorted(EXPECTED_SUMMARY))
def test_summary_rows(summary, ticker):
    for field, want in zip(SUMMARY_FIELDS, EXPECTED_SUMMARY[ticker]):
        if want is None and field == "macd_signal":
            continue  # a near tie on a straight line; not asserted
        assert summary[ticker][field] == want, (ticker, field)


@pytest.mark.parametrize(
    "ticker,rsi,macd,signal,ma50",
    [
        ("UP", 100.0, 7.0, 7.0, 334.5),
        ("SPIKE", 13.151555, -4.478929, -5.062205, 104.0),
        ("BUY", 16.018993, -1.871623, -2.723482, 98.0),
        ("SELL", 83.981007, 1.871623, 2.723482, 202.0),
    ],
)
def test_last_bar_technicals(technicals, ticker, rsi, macd, signal, ma50):
    last = technicals[technicals.ticker == ticker].iloc[-1]
    assert last.rsi_14 == pytest.approx(rsi, abs=1e-6)
    assert last.macd == pytest.approx(macd, abs=1e-6)
    assert last.macd_signal == pytest.approx(signal, abs=1e-6)
    assert last.ma_50 == pytest.approx(ma50, abs=1e-9)


def test_up_bands(technicals):
    last = technicals[technicals.ticker == "UP"].iloc[-1]
    assert last.bb_mid == pytest.approx(349.5)
    assert (last.bb_upper - last.bb_mid) / 2 == pytest.approx(5.766281, abs=1e-6)


def test_warm_up_edges(technicals):
    up = technicals[technicals.ticker == "UP"].reset_index(drop=True)
    first = {c: int(up[c].first_valid_index()) + 1 for c in ["rsi_14", "bb_mid", "macd", "macd_signal", "ma_50", "ma_200"]}
    assert first == {"rsi_14": 14, "bb_mid": 20, "macd": 26, "macd_signal": 34, "ma_50": 50, "ma_200": 200}


def test_flat_series_is_exact(technicals):
    flat = technicals[technicals.ticker == "FLAT"]
    assert (flat.macd.dropna() == 0.0).all()
    assert (flat.macd_signal.dropna() == 0.0).all()
    assert (flat.ma_50.dropna() == 100.0).all()


def test_flat_at_many_prices_gives_zero_macd(spark):
    prices = [round(100.01 + 0.37 * i, 2) for i in range(11)]
    rows = [r for p in prices for r in series_rows(f"P{p}", [p] * 40)]
    df = indicators.with_macd(spark.createDataFrame(rows, "ticker string, date date, close double"))
    values = [r["macd"] for r in df.where("macd IS NOT NULL").collect()]
    assert values and all(v == 0.0 for v in values)


def test_tiny_bar_by_bar(spark):
    df = spark.createDataFrame(series_rows("TINY", SERIES["TINY"]), "ticker string, date date, close double")
    df = series.with_rebased(series.with_cumulative_return(series.with_daily_return(df)))
    df = series.with_running_max_drawdown(series.with_drawdown(df))
    got = [(r.daily_return, r.cumulative_return, r.rebased, r.max_drawdown) for r in df.orderBy("date").collect()]
    want = [(None, None, 100, 0), (0.1, 0.1, 110, 0), (-0.1, -0.01, 99, -0.1), (0, -0.01, 99, -0.1), (0.2, 0.188, 118.8, -0.1)]
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-12)


def test_spike_anomalies(prices):
    rows = tables.anomalies_table(prices).where("ticker = 'SPIKE'").collect()
    assert [(r.daily_return_pct, r.anomaly_type) for r in rows] == [(20.0, "Large gain"), (-25.0, "Large drop")]
    assert tables.anomalies_table(prices).where("ticker = 'UP'").count() == 166
    assert tables.anomalies_table(prices).where("ticker IN ('FLAT', 'TINY')").count() == 0


def test_zero_close_gives_null_return_without_error(spark):
    df = spark.createDataFrame(series_rows("Z", [10, 0, 5, 6]), "ticker string, date date, close double")
    got = [r.daily_return for r in series.with_daily_return(df).orderBy("date").collect()]
    assert got[0] is None and got[1] == -1.0 and got[2] is None and got[3] == pytest.approx(0.2)


@pytest.mark.parametrize("n", [511, 512, 513, 1100])
def test_ema_matches_recursion_across_blocks(spark, n):
    rng = np.random.default_rng(n)
    closes = 100 + np.cumsum(rng.normal(0, 1, n))
    df = spark.createDataFrame(series_rows("R", closes), "ticker string, date date, close double")
    for alpha in (1 / 14, 2 / 13, 0.2, 0.9, 1.0):
        got = np.array([r.ema for r in indicators.with_ema(df, alpha, 1).orderBy("date").collect()])
        want = pd.Series(closes).ewm(alpha=alpha, adjust=False).mean().to_numpy()
        assert np.max(np.abs(got - want)) < 1e-9, alpha


def test_rsi_bounds(spark):
    rng = np.random.default_rng(7)
    closes = 50 + np.cumsum(rng.normal(0, 2, 400))
    df = spark.createDataFrame(series_rows("R", np.abs(closes) + 1), "ticker string, date date, close double")
    values = [r.rsi_14 for r in indicators.with_rsi(df).collect() if r.rsi_14 is not None]
    assert values and all(0.0 <= v <= 100.0 for v in values)


def test_rounding_is_half_even_on_the_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (-0.001,), (None,)], "x double")
    got = [r.y for r in df.select(round_half_even("x", 2).alias("y")).collect()]
    assert got[:4] == [0.12, 1.01, 0.55, 0.0]
    assert math.copysign(1.0, got[3]) == 1.0 and got[4] is None


def test_shuffled_input_changes_nothing(prices):
    a = sorted(tables.technicals_table(prices).collect())
    b = sorted(tables.technicals_table(prices.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b


def test_drawdown_episodes(spark):
    closes = [100, 90, 80, 95, 100, 110, 105, 120, 100]
    df = spark.createDataFrame(series_rows("E", closes), "ticker string, date date, close double")
    rows = series.drawdown_episodes(df).orderBy("peak_date").collect()
    got = [
        (r.peak_close, r.trough_close, r.depth_pct, r.recovery_date is not None, r.bars_to_trough, r.bars_to_recovery)
        for r in rows
    ]
    assert got == [
        (100.0, 80.0, -20.0, True, 2, 4),
        (110.0, 105.0, -4.55, True, 1, 2),
        (120.0, 100.0, -16.67, False, 1, None),
    ]
