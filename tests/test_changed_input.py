"""Jobs that keep tables must notice every change of their input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.config import RefreshParams
from barflow.operators import metrics, series
from barflow.plans import merge, publish, refresh
from barflow.sources import tables as src


@pytest.fixture(scope="module")
def raw(spark):
    """Bars of a few tickers from the smallest test tables."""
    rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "bar_loads.parquet"))
    few = [r["ticker"] for r in rows.select("ticker").distinct().orderBy("ticker").limit(3).collect()]
    return rows.where(F.col("ticker").isin([*few, "^IDX"]))


def test_late_rows_of_a_merged_load_are_merged(spark, raw, tmp_path):
    root = str(tmp_path)
    merge.merge_loads(spark, raw.where("date < '2025-01-01'"), root)
    merge.merge_loads(spark, raw, root)
    expected = merge.bars_of(merge.merge_rows(None, raw))
    stored = merge.stored_bars(spark, root)
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected).isEmpty()


def test_refresh_publishes_replaced_input_and_returns_to_earlier_parameters(spark, raw, tmp_path):
    data, root = f"{tmp_path}/bar_loads.parquet", f"{tmp_path}/published"
    read = lambda: src.read_bar_loads(spark, str(tmp_path))
    raw.where("date < '2025-06-01'").coalesce(1).write.parquet(data)
    before = dict(map(tuple, refresh.refresh(spark, read(), root).collect()))["prices"]
    raw.coalesce(1).write.mode("overwrite").parquet(data)
    after = dict(map(tuple, refresh.refresh(spark, read(), root).collect()))["prices"]
    assert after > before
    assert publish.read_published(spark, root, "prices").count() == after

    first = sorted(publish.read_published(spark, root, "summary").collect())
    refresh.refresh(spark, read(), root, RefreshParams(risk_free=0.2))
    assert sorted(publish.read_published(spark, root, "summary").collect()) != first
    refresh.refresh(spark, read(), root)
    assert sorted(publish.read_published(spark, root, "summary").collect()) == first


def test_stream_reads_a_table_of_several_files(spark, raw, tmp_path):
    raw.repartition(3).write.parquet(f"{tmp_path}/data/bar_loads.parquet")
    stored = jobs.stream_bar_loads(spark, f"{tmp_path}/data", root=f"{tmp_path}/state")
    assert stored.count() == merge.merge_rows(None, raw).count()


def test_as_of_moves_the_figures(spark, raw, tmp_path):
    raw.write.parquet(f"{tmp_path}/bar_loads.parquet")
    last = lambda **date: jobs.latest_prices(spark, str(tmp_path), **date).agg(F.max("last_date")).first()[0]
    assert last(as_of=dt.date(2025, 7, 1)) < dt.date(2025, 7, 1) < last()


@pytest.mark.parametrize("price", [101.7, 33.33, 0.1])
def test_average_of_a_price_that_stands_still_is_the_price(spark, price):
    closes = [price * (2 - k / 100) for k in range(80)] + [price] * 60
    bars = spark.createDataFrame([("A", dt.date(2025, 1, 1) + dt.timedelta(k), c) for k, c in enumerate(closes)], "ticker string, date date, close double")
    assert series.with_moving_averages(bars).orderBy(F.desc("date")).first()["ma_50"] == price


def test_beta_skips_sessions_that_the_index_misses(spark):
    rows = [("A", dt.date(2025, 1, 1) + dt.timedelta(k), 2.0 * (k % 5), None if k == 6 else 1.0 * (k % 5)) for k in range(12)]
    returns = spark.createDataFrame(rows, "ticker string, date date, daily_return double, benchmark_return double")
    beta = [r["beta"] for r in metrics.rolling_beta(returns, 5).orderBy("date").collect()]
    assert beta[:4] == [None] * 4 and beta[6] is None
    assert beta[7:] == pytest.approx([2.0] * 5)
