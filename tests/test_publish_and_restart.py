"""Publishing, the resumable refresh, the bars merge, the CSV export and the delivery stream."""

import os
import time

import pyarrow.parquet as pq
import pytest

from barflow import jobs
from barflow.operators.cleaning import clean_bars
from barflow.plans import merge, publish, refresh, tables
from barflow.sources import csv_files
from barflow.sources.tables import read_bar_loads
from barflow.streaming import bars as stream


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_published_version_is_visible_only_when_registered(spark, scratch):
    df = spark.range(10)
    assert publish.entry(spark, scratch, "t", "1") is None
    # An attempt that never registered, as a stopped write leaves it.
    df.write.parquet(os.path.join(scratch, "t", "version=1", "attempt=stopped"))
    assert publish.entry(spark, scratch, "t", "1") is None
    assert publish.publish_once(df, scratch, "t", "1") == 10
    assert publish.publish_once(df, scratch, "t", "1") == 10
    assert publish.catalog(spark, scratch).count() == 1
    assert publish.read_published(spark, scratch, "t", "1").count() == 10


def test_refresh_resumes_and_rerun_is_a_no_op(spark, small_dir, scratch):
    raw = read_bar_loads(spark, small_dir)
    full = sorted_rows(refresh.refresh(spark, raw, os.path.join(scratch, "whole")))

    # A run that stopped after three tables, with a fourth written but never registered.
    root = os.path.join(scratch, "stopped")
    version = f"{refresh.RefreshParams().tag()}-{refresh.input_fingerprint(raw)}"
    prices = tables.prices_table(raw)
    publish.publish(prices, root, "prices", version)
    enriched = tables.enriched_stocks(publish.read_published(spark, root, "prices", version))
    publish.publish(enriched, root, "enriched_bars", version)
    publish.publish(enriched.select(*tables.RISK_COLUMNS), root, "risk", version)
    enriched.select(*tables.TECHNICALS_COLUMNS).limit(5).write.parquet(
        os.path.join(root, "technicals", f"version={version}", "attempt=partial")
    )

    resumed = sorted_rows(refresh.refresh(spark, raw, root))
    assert resumed == full
    entries = publish.catalog(spark, root).count()
    assert sorted_rows(refresh.refresh(spark, raw, root)) == full
    assert publish.catalog(spark, root).count() == entries
    published = refresh.read_tables(spark, root)
    assert {n: published[n].count() for n in refresh.TABLE_NAMES if n != "correlation"} == {
        n: c for n, c in full if n != "correlation"
    }


def test_refresh_fails_clearly_on_repeated_keys(spark):
    rows = [("2025-01-02", "X", 1.0)] * 2
    bars = spark.createDataFrame(rows, "date string, ticker string, close double")
    with pytest.raises(refresh.DuplicateBars):
        refresh.assert_unique_bars(bars)


def test_merge_is_order_free_and_idempotent(spark, small_dir, scratch):
    raw = read_bar_loads(spark, small_dir)
    expected = sorted_rows(clean_bars(raw))
    loads = sorted(r.load_id for r in raw.select("load_id").distinct().collect())
    # Newest loads first, one at a time, then everything again in the stated order.
    for load in reversed(loads):
        merge.merge_loads(spark, raw, scratch, spark.createDataFrame([(load,)], "load_id bigint"))
    version = merge.merge_loads(spark, raw, scratch)
    assert version == len(loads)
    assert sorted_rows(merge.stored_bars(spark, scratch)) == expected
    assert merge.merge_loads(spark, raw, scratch) == version


def test_csv_round_trip(spark, small_dir, scratch):
    prices = jobs.prices_table(spark, small_dir)
    csv_files.write_bars_csv(prices, scratch)
    back = csv_files.read_bars_csv(spark, scratch)
    assert sorted_rows(back) == sorted_rows(prices)
    first_line = spark.read.text(publish.entry(spark, scratch, csv_files.NAME)["path"]).first()[0]
    assert first_line == "date,ticker,open,high,low,close,volume"


def split_by_load(raw_path, folder):
    """Write each load's rows as its own delivery file, oldest load first."""
    table = pq.read_table(raw_path)
    frame = table.to_pandas()
    os.makedirs(folder, exist_ok=True)
    order = frame.groupby("load_id")["loaded_at"].max().sort_values().index
    for i, load in enumerate(order):
        part = frame[frame.load_id == load]
        pq.write_table(
            __import__("pyarrow").Table.from_pandas(part, schema=table.schema, preserve_index=False),
            os.path.join(folder, f"bar_loads-{i:05d}.parquet"),
        )
    return len(order)


def test_stream_survives_a_restart(spark, small_dir, scratch):
    deliveries = os.path.join(scratch, "deliveries")
    files = split_by_load(os.path.join(small_dir, "bar_loads.parquet"), deliveries)
    root = os.path.join(scratch, "state")
    raw = read_bar_loads(spark, small_dir)

    query = stream.start(spark, deliveries, root, files="bar_loads-*.parquet", max_files_per_trigger=1)
    deadline = time.time() + 600
    while query.isActive and len(query.recentProgress) < files // 2 and time.time() < deadline:
        time.sleep(0.5)
    query.stop()  # stopped part way
    assert stream._latest_committed(spark, root) is not None
    # Started again from its saved progress: nothing is lost or doubled.
    stream.run_until_caught_up(spark, deliveries, root, files="bar_loads-*.parquet", max_files_per_trigger=2)

    assert sorted_rows(stream.current(spark, root, stream.STORED)) == sorted_rows(clean_bars(raw))
    expected_returns = jobs.stream_daily_returns(spark, small_dir, root=os.path.join(scratch, "whole"))
    assert sorted_rows(stream.current(spark, root, stream.RETURNS)) == sorted_rows(expected_returns)
    summary = stream.current(spark, root, stream.SUMMARY)
    assert sorted_rows(summary) == sorted_rows(tables.summary_table(tables.prices_table(raw)))
