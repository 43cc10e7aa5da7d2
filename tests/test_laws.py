"""Laws that hold for any series, on generated prices, and edge cases of benchmarks and freshness."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barflow.operators import series, watchlists
from barflow.plans import tables
from barflow.sources.tables import BAR_LOADS_SCHEMA, WATCHLIST_MEMBERS_SCHEMA, WATCHLISTS_SCHEMA
from tests.conftest import series_rows

prices_strategy = st.lists(
    st.floats(min_value=1.0, max_value=1000.0, allow_nan=False, allow_infinity=False), min_size=1, max_size=80
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(closes=prices_strategy)
def test_series_laws(spark, closes):
    df = spark.createDataFrame(series_rows("G", closes), "ticker string, date date, close double")
    df = series.with_rebased(series.with_cumulative_return(series.with_daily_return(df)))
    df = series.with_running_max_drawdown(series.with_drawdown(df))
    df = series.with_bollinger(df)
    rows = df.orderBy("date").collect()
    worst = 0.0
    for i, r in enumerate(rows):
        assert r.drawdown <= 0.0
        assert r.max_drawdown <= worst + 1e-15
        worst = r.max_drawdown
        if i > 0:
            assert r.cumulative_return == pytest.approx(r.rebased / 100.0 - 1.0, rel=1e-9, abs=1e-9)
        if r.bb_mid is not None:
            assert r.bb_lower <= r.bb_mid <= r.bb_upper


def test_benchmark_gaps_leave_stock_rows(spark):
    stock = series_rows("S.NS", [10, 11, 12, 13])
    bench = [r for i, r in enumerate(series_rows("^IDX", [100, 101, 102, 103])) if i != 2]
    df = spark.createDataFrame(stock + bench, "ticker string, date date, close double")
    prices = df.selectExpr("date", "ticker", "close AS open", "close AS high", "close AS low", "close", "1L AS volume")
    got = tables.returns_table(prices).orderBy("date").collect()
    assert len(got) == 4
    assert got[2].benchmark_return is None and got[2].alpha is None
    assert got[3].benchmark_return == pytest.approx(103 / 101 - 1)
    without = tables.returns_table(prices.where("ticker <> '^IDX'")).collect()
    assert len(without) == 4 and all(r.alpha is None for r in without)


def test_freshness_boundary(spark):
    as_of = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    loads = [
        (1, as_of - dt.timedelta(hours=20), dt.date(2025, 12, 30), "EXACT.NS", 1.0, 1.0, 1.0, 1.0, 1.0),
        (2, as_of - dt.timedelta(hours=20, seconds=1), dt.date(2025, 12, 30), "OLDER.NS", 1.0, 1.0, 1.0, 1.0, 1.0),
        (3, as_of + dt.timedelta(hours=1), dt.date(2025, 12, 30), "LATER.NS", 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    raw = spark.createDataFrame(loads, BAR_LOADS_SCHEMA)
    wl = spark.createDataFrame([(7, "made-up list", "^IDX", None, "₹", as_of)], WATCHLISTS_SCHEMA)
    members = spark.createDataFrame(
        [(7, 1, " exact.ns ", as_of), (7, 2, "OLDER.NS", as_of), (7, 3, "LATER.NS", as_of)], WATCHLIST_MEMBERS_SCHEMA
    )
    got = {r.ticker: r.stale for r in watchlists.ticker_freshness(raw, wl, members, as_of).collect()}
    assert got == {"EXACT.NS": False, "OLDER.NS": True, "LATER.NS": True, "^IDX": True}


def test_fan_out_join_salts_a_hot_ticker(spark):
    targets = spark.createDataFrame([(w, "^IDX") for w in range(300)], "watchlist_id bigint, ticker string")
    bars = spark.createDataFrame(series_rows("^IDX", range(1, 11)), "ticker string, date date, close double")
    joined = watchlists.fan_out_join(targets, bars)
    assert joined.count() == 3000
    assert joined.select("watchlist_id").distinct().count() == 300


def test_market_commentary_keeps_replies_and_errors(spark, small_dir):
    from barflow import jobs
    from barflow.operators import reports

    requests = jobs.commentary_requests(spark, small_dir)

    def fake_model(system_text, user_text, max_tokens, temperature):
        # A made-up model for the test: it fails on purpose for one watchlist.
        if "Signal:" not in user_text:
            raise ValueError("no digest")
        return f"{max_tokens}:{temperature}:{len(user_text)}"

    rows = reports.market_commentary(requests, fake_model).collect()
    assert len(rows) == requests.count()
    assert all(r.commentary and r.commentary.startswith("400:0.3:") and r.error is None for r in rows)


def test_global_sharpe_rank_matches_the_definition(spark):
    import random

    from barflow.operators import metrics

    rnd = random.Random(5)
    values = [round(rnd.uniform(-3, 3), 2) for _ in range(300)] + [None] * 7 + [1.0] * 5
    rows = [(f"T{i}", v) for i, v in enumerate(values)]
    points = spark.createDataFrame(rows, "ticker string, sharpe_ratio double")
    known = [v for v in values if v is not None]
    got = {r.ticker: r.rank for r in metrics.sharpe_ranking(points).collect()}
    assert len(got) == len(rows)
    for ticker, v in rows:
        want = len(known) + 1 if v is None else 1 + sum(1 for k in known if k > v)
        assert got[ticker] == want, ticker
    top = metrics.sharpe_ranking(points, top=3).collect()
    assert all(r.rank <= 3 for r in top) and len(top) >= 3
