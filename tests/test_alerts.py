"""Alerts at each load against indicators computed anew from the bars known then; all prices are made up."""

import datetime as dt
import random

import pytest

from barflow import config, jobs
from barflow.functions import labels
from barflow.operators import alerts, cleaning, indicators, series
from barflow.plans import tables

RAW = "load_id bigint, loaded_at timestamp, date date, ticker string, open double, high double, low double, close double, volume double"


def _deliveries():
    """Loads of one or several sessions, with corrections, late sessions, loads at one time and a flat stock."""
    dice = random.Random(3)
    rows, first = [], dt.date(2025, 1, 1)
    for ticker in ("A", "B", "FLAT", "^IDX"):
        price, load, day = 100.0, 0, 0
        while day < 85:
            load += 1
            known = 48 if load == 1 else dice.choice([0, 1, 1, 2])
            days = [*range(day, day + known), *dice.sample(range(max(1, day)), min(day, 2))]
            day += known
            for k in days:
                price = price if ticker == "FLAT" else price * dice.uniform(0.93, 1.07)
                if dice.random() > 0.05:
                    # Loads 2k and 2k + 1 land together.
                    rows.append((load, dt.datetime(2025, 6, 1) + dt.timedelta(hours=load // 2), first + dt.timedelta(k), ticker, None, None, None, price, 1.0))
    dice.shuffle(rows)
    return rows + rows[:20]


def _expected(spark, rows):
    """The same alerts by running the ordinary indicators on every state of the bars."""
    before, newest, found = {}, {}, {}
    states = []
    for time, load in sorted({(r[1], r[0]) for r in rows}):
        for ticker in sorted({r[3] for r in rows if (r[1], r[0]) == (time, load)} - {"^IDX"}):
            last = max(r[2] for r in rows if (r[1], r[0], r[3]) == (time, load, ticker))
            if last > newest.get(ticker, dt.date.min):
                newest[ticker] = last
                known = [r for r in rows if r[3] == ticker and (r[1], r[0]) <= (time, load)]
                states += [(*r[:3], f"{ticker}/{time.isoformat()}/{load}", *r[4:]) for r in known]
    bars = tables.lookback(cleaning.clean_bars(spark.createDataFrame(states, RAW)), dt.date(2026, 1, 1)).select("ticker", "date", "close")
    df = indicators.with_technicals(series.with_moving_averages(bars, windows=(50,)))
    df = df.select("ticker", "date", labels.macd_trend().alias("m"), labels.rsi_zone().alias("r"), labels.scorecard().alias("s"))
    series_of = {}
    for row in df.collect():
        series_of.setdefault(row.ticker, []).append(row)
    for name in sorted(series_of, key=lambda n: (n.split("/")[1], int(n.split("/")[2]))):
        ticker, time, load = name.split("/")
        if len(series_of[name]) >= 50:
            last = max(series_of[name], key=lambda r: r.date)
            now = (last.m, last.r, last.s)
            if before.get(ticker, now) != now:
                found[dt.datetime.fromisoformat(time), int(load), ticker] = (last.date, *[x for pair in zip(now, before[ticker]) for x in pair])
            before[ticker] = now
    return found


@pytest.mark.parametrize("together", [7, 256])
def test_alerts_equal_indicators_of_every_past_state(spark, monkeypatch, together):
    monkeypatch.setattr(alerts, "TOGETHER", together)
    rows = _deliveries()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in alerts.signal_alerts(spark.createDataFrame(rows, RAW)).collect()}
    assert len(found) > 5 and found == _expected(spark, rows)


def test_running_again_stores_nothing_twice(spark, small_dir, scratch):
    first = jobs.signal_alerts(spark, small_dir, root=scratch).collect()
    assert first and sorted(jobs.signal_alerts(spark, small_dir, root=scratch).collect()) == sorted(first)
    assert all(r.ticker != config.DEFAULT_BENCHMARK for r in first)


def test_no_deliveries(spark):
    assert alerts.signal_alerts(spark.createDataFrame([], RAW)).isEmpty()
