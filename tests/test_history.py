"""Past states of the bars and summaries of past sessions.  Prices are made up for these tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow import config, jobs
from barflow.operators import cleaning, history
from barflow.plans import tables
from barflow.sources import tables as src
from tests.compare import differences


def test_versions_are_the_bars_known_at_each_time(spark, odd_dir):
    raw = src.read_bar_loads(spark, odd_dir).cache()
    versions = history.bar_history(raw).cache()
    columns = tables.BAR_COLUMNS
    for t in ["2025-03-01", "2025-09-15 12:00:00", "2030-01-01"]:
        known = versions.where((F.col("valid_from") <= F.lit(t).cast("timestamp")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(t).cast("timestamp"))))
        expected = cleaning.clean_bars(raw.where(F.col("loaded_at") <= F.lit(t).cast("timestamp")))
        assert not differences(known.select(*columns).collect(), expected.select(*columns).collect())


def test_a_return_to_earlier_values_is_a_new_version(spark):
    day, at = dt.date(2025, 1, 2), lambda h: dt.datetime(2025, 1, 3, h, tzinfo=dt.timezone.utc)
    rows = [(k, at(h), day, "A", None, 2.0, 1.0, close, volume) for k, (h, close, volume) in enumerate(
        [(1, 10.0, 5.0), (2, 10.0, 5.0), (3, 11.0, None), (4, None, 5.0), (5, 11.0, float("nan")), (6, 10.0, 5.0)])]
    found = history.bar_history(spark.createDataFrame(rows, src.BAR_LOADS_SCHEMA)).orderBy("valid_from").collect()
    hours = lambda name: [r[name] and r[name].astimezone(dt.timezone.utc).hour for r in found]
    assert hours("valid_from") == [1, 3, 6] and hours("valid_to") == [3, 6, None]


def test_backfilled_summaries_equal_the_daily_ones(spark, odd_dir):
    raw = src.read_bar_loads(spark, odd_dir)
    bars = cleaning.clean_bars(raw).cache()
    dates = history.sessions(bars, dt.date(2025, 1, 1), dt.date(2026, 1, 1))[::60]
    found = history.summary_backfill(bars, dates).cache()
    for date in dates:
        expected = tables.summary_table(tables.lookback(bars, date)).collect()
        assert expected and not differences(found.where(F.col("as_of") == F.lit(date)).drop("as_of").collect(), expected)


def test_backfilled_summaries_of_short_and_flat_series(spark):
    chance = np.random.default_rng(2)
    flat = [5.0] * 60
    closes = {"FLAT": flat, "NEW": [7.0], "ZERO": [0.0, 0.0, 3.0, 2.0] * 9, "STOPS": [*chance.uniform(5, 9, 40), *flat], "UP": list(np.arange(1.0, 90)), "WAVE": list(10 + np.sin(np.arange(90)))}
    start = dt.date(2025, 1, 1)
    bars = spark.createDataFrame([(t, start + dt.timedelta(k), float(c)) for t, own in closes.items() for k, c in enumerate(own)], "ticker string, date date, close double")
    dates = [start + dt.timedelta(k) for k in (0, 1, 2, 15, 27, 36, 52, 70, 100, 130)]
    found = history.summary_backfill(bars, dates, days=45).cache()
    for date in dates:
        expected = tables.summary_table(tables.lookback(bars, date, 45)).collect()
        assert not differences(found.where(F.col("as_of") == F.lit(date)).drop("as_of").collect(), expected)


def test_a_date_run_again_replaces_only_its_summary(spark, odd_dir, scratch):
    run = lambda start, end, rate: jobs.summary_backfill(spark, odd_dir, start, end, risk_free=rate, root=scratch)
    first = run(dt.date(2025, 6, 3), dt.date(2025, 6, 6), 0.06)
    days = {r.as_of for r in first.collect()}
    again = run(dt.date(2025, 6, 4), dt.date(2025, 6, 5), 0.5).collect()
    from barflow.plans import dated

    stored = dated.read_dates(spark, scratch, "summaries", first.schema).collect()
    assert len(days) == 3 and {r.as_of for r in again} == {dt.date(2025, 6, 4)} and len(stored) == len(first.collect())
    assert {r for r in stored if r.as_of == dt.date(2025, 6, 4)} == set(again) and not set(again) & set(first.collect())
