"""Physical plans: filters reach the scan, one exchange per keyed stage, no Python in the window work."""

import re

from barflow import jobs
from barflow.plans import tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_and_close_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(jobs.prices_table(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(date,2024-01-02)" in scan and "LessThan(date,2026-01-01)" in scan
    assert "IsNotNull(close)" in scan


def test_projection_prunes_scan_columns(spark, small_dir):
    plan = plan_of(jobs.list_tickers(spark, small_dir))
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "open" not in read_schema and "high" not in read_schema and "volume" not in read_schema


def test_technicals_use_two_exchanges_and_no_python(spark, small_dir):
    plan = plan_of(jobs.technicals_table(spark, small_dir))
    # One exchange for cleaning (ticker, date), one for the series (ticker).
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_enriched_frame_is_one_pass(spark, small_dir):
    enriched = tables.enriched_stocks(jobs.prices_table(spark, small_dir))
    plan = plan_of(enriched)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert len(re.findall(r"\bSort \[", plan)) <= 4


def test_summary_reuses_the_series_partitioning(spark, small_dir):
    plan = plan_of(jobs.summary_table(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


def test_benchmark_join_is_broadcast(spark, small_dir):
    plan = plan_of(jobs.returns_table(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
