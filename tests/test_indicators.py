"""Exponential indicators against the plain recursion, on a series that moves and then stalls."""

import datetime as dt

import pytest

from barflow.operators import indicators

CLOSES = [100 + (k * 37 % 11) - 0.05 * k for k in range(220)] + [91.0] * 250 + [91.5, 90.0, 93.25]


@pytest.fixture(scope="module")
def closes(spark):
    start = dt.date(2024, 1, 1)
    rows = [("STALL", start + dt.timedelta(days=k), close) for k, close in enumerate(CLOSES)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def average(values, alpha):
    result = values[:1]
    for value in values[1:]:
        result.append(alpha * value + (1 - alpha) * result[-1])
    return result


@pytest.mark.parametrize("window", [2, 3, 14])
def test_rsi_of_a_stalled_series(closes, window):
    changes = [0.0] + [b - a for a, b in zip(CLOSES, CLOSES[1:])]
    gain = average([max(c, 0.0) for c in changes], 1 / window)
    loss = average([max(-c, 0.0) for c in changes], 1 / window)
    want = [None if k + 1 < window else 100 - 100 / (1 + g / lo) if lo else 100.0 for k, (g, lo) in enumerate(zip(gain, loss))]
    found = [r.rsi_14 for r in indicators.with_rsi(closes, window).orderBy("date").collect()]
    assert found == pytest.approx(want, abs=1e-6)


@pytest.mark.parametrize("fast, slow, signal", [(12, 26, 9), (3, 200, 9)])
def test_macd_with_any_spans(closes, fast, slow, signal):
    lines = zip(average(CLOSES, 2 / (fast + 1)), average(CLOSES, 2 / (slow + 1)))
    macd = [a - b for a, b in lines][slow - 1 :]
    smoothed = average(macd, 2 / (signal + 1))
    rows = indicators.with_macd(closes, fast, slow, signal).orderBy("date").collect()
    assert [r.macd for r in rows] == pytest.approx([None] * (slow - 1) + macd, abs=1e-9)
    assert [r.macd_signal for r in rows] == pytest.approx([None] * (slow + signal - 2) + smoothed[signal - 1 :], abs=1e-9)


def test_symbols_lose_any_surrounding_white_space(spark):
    from barflow.operators import watchlists

    typed = spark.createDataFrame([("\t arvela.ns \n",), ("A B",)], "ticker string")
    assert [r[0] for r in typed.select(watchlists.resolve()).collect()] == ["ARVELA.NS", "A B"]
