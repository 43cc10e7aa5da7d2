"""Forward returns and trading results of signals, on bars made up here."""

import datetime as dt
import random

import pytest

from barflow.operators.signals import RULES, SIGNALS, signal_backtest, signal_forward_returns

DDL = "ticker string, date date, close double, scorecard string, macd_trend string, rsi_zone string"


def test_forward_returns(spark):
    closes = [9.0, 10.0, 0.0, 20.0, 5.0]
    scores = ["BUY", "BUY", "BUY", "SELL", "HOLD"]
    rows = [("A", dt.date(2025, 1, 1 + i), c, s, "Bullish", "neutral") for i, (c, s) in enumerate(zip(closes, scores))]
    got = {(r.indicator, r.signal, r.horizon): (r.signals, r.mean_return, r.win_share)
           for r in signal_forward_returns(spark.createDataFrame(rows, DDL), horizons=(1, 2), first_bar=2).collect()}
    assert len(got) == 2 * sum(map(len, SIGNALS.values()))
    # Bar 1 is warm-up, bar 3 has a close of 0, and bar 5 has no later bar.
    assert got["scorecard", "BUY", 1] == (1, -1.0, 0.0)
    assert got["scorecard", "SELL", 1] == (1, -0.75, 0.0)
    assert got["scorecard", "HOLD", 1] == (0, None, None)
    assert got["scorecard", "BUY", 2] == (1, 1.0, 1.0)
    assert got["macd_trend", "Bullish", 1] == (2, -0.875, 0.0)
    assert got["rsi_zone", "oversold", 2] == (0, None, None)


def test_no_bars(spark):
    found = signal_forward_returns(spark.createDataFrame([], DDL)).collect()
    assert len(found) == 24 and all(r.signals == 0 and r.mean_return is None for r in found)


def _traded(closes, labels, buy, sell, first_bar):
    """Bars held, trades, returns and drawdowns of one rule, bar by bar."""
    holds = was_held = False
    bars = trades = 0
    value, peak, fall = [1.0, 1.0], [1.0, 1.0], [0.0, 0.0]
    for k in range(first_bar, len(closes)):  # bar number k + 1
        holds = {buy: True, sell: False}.get(labels[k - 1], holds)
        bars, trades = bars + holds, trades + (holds and not was_held)
        was_held = holds
        for i, growth in enumerate([closes[k] / closes[k - 1] if holds else 1.0, closes[k] / closes[k - 1]]):
            value[i] *= growth
            peak[i] = max(peak[i], value[i])
            fall[i] = min(fall[i], value[i] / peak[i] - 1)
    return bars, trades, value[0] - 1, value[1] - 1, fall[0], fall[1]


def test_backtest_equals_trading_bar_by_bar(spark):
    dice = random.Random(5)
    rows, expected = [], {}
    for ticker, size in {"A": 40, "B": 6, "C": 5, "D": 25}.items():
        closes = [dice.uniform(5, 15) for _ in range(size)]
        # D never gives a signal.
        labels = {rule: [dice.choice([*SIGNALS[rule], None]) if ticker != "D" else None for _ in closes] for rule in RULES}
        rows += [(ticker, dt.date(2025, 1, 1) + dt.timedelta(k), c, *(labels[rule][k] for rule in SIGNALS)) for k, c in enumerate(closes)]
        if size > 5:
            expected |= {(rule, ticker): _traded(closes, labels[rule], *sides, 5) for rule, sides in RULES.items()}
    dice.shuffle(rows)
    found = {(r.rule, r.ticker): tuple(r)[2:] for r in signal_backtest(spark.createDataFrame(rows, DDL), first_bar=5).collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values)
    assert signal_backtest(spark.createDataFrame([], DDL)).isEmpty()
