"""Raw deliveries with every kind of repeat and gap, built here; cleaning and its audits."""

import datetime as dt

import pytest

from barflow.operators import cleaning
from barflow.plans import merge
from barflow.sources.tables import BAR_LOADS_SCHEMA

NAN = float("nan")
T1 = dt.datetime(2025, 1, 2, 10, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 2, 2, 10, tzinfo=dt.timezone.utc)
D1, D2, D3 = dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2025, 1, 1)

# Made-up deliveries for the test, one case per row comment.
RAW = [
    # load 1: A on D1 twice (exact copies), A on D2, B on D1 with NaN close
    (1, T1, D1, "A", 10.0, 11.0, 9.0, 10.5, 100.0),
    (1, T1, D1, "A", 10.0, 11.0, 9.0, 10.5, 100.0),
    (1, T1, D2, "A", 10.5, 12.0, 10.0, 11.0, NAN),
    (1, T1, D1, "B", NAN, NAN, NAN, NAN, 5.0),
    # load 2, later: revises A on D2, repeats A on D2 with a smaller close, adds B on D1 with a NULL close
    (2, T2, D2, "A", 10.5, 12.0, 10.0, 11.5, 7.9),
    (2, T2, D2, "A", 10.5, 12.0, 10.0, 11.2, 8.0),
    (2, T2, D1, "B", None, None, None, None, None),
    # load 3 landed with the same time as load 2 but a larger id: wins A on D3 over load 2's row
    (2, T2, D3, "A", 1.0, 1.0, 1.0, 0.0, 1.0),
    (3, T2, D3, "A", 2.0, 2.0, 2.0, 2.5, -3.7),
    # lower-case ticker is a different symbol
    (3, T2, D3, "a", 2.0, 2.0, 2.0, 2.5, None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW, BAR_LOADS_SCHEMA)


def test_clean_bars(raw):
    got = {(r.ticker, r.date): r for r in cleaning.clean_bars(raw).collect()}
    assert set(got) == {("A", D1), ("A", D2), ("A", D3), ("a", D3)}
    assert got[("A", D1)].close == 10.5 and got[("A", D1)].volume == 100
    assert got[("A", D2)].close == 11.5 and got[("A", D2)].volume == 7
    assert got[("A", D3)].close == 2.5 and got[("A", D3)].volume == -3


def test_rejected_rows_account_for_every_raw_row(raw):
    rejected = cleaning.rejected_bar_rows(raw).collect()
    assert len(rejected) + cleaning.clean_bars(raw).count() == raw.count()
    reasons = sorted((r.ticker, str(r.date), r.load_id, r.reason) for r in rejected)
    assert reasons == sorted(
        [
            ("A", str(D1), 1, "duplicate"),
            ("A", str(D2), 1, "superseded"),
            ("A", str(D2), 2, "duplicate"),
            ("A", str(D3), 2, "superseded"),
            ("B", str(D1), 1, "missing_close"),
            ("B", str(D1), 2, "missing_close"),
        ]
    )
    assert all(r.close is None for r in rejected if r.reason == "missing_close")


def test_rejected_rows_are_shuffled_once(raw):
    plan = cleaning.rejected_bar_rows(raw)._jdf.queryExecution().sparkPlan().toString()
    executed = cleaning.rejected_bar_rows(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and executed.count("Exchange hashpartitioning") == 1


def test_merged_loads_are_dealt_by_key_before_they_are_sorted(raw):
    plan = merge.merge_rows(None, raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.rindex("Aggregate") < plan.index("Exchange hashpartitioning")


def test_duplicate_keys_inside_loads(raw):
    got = {(r.load_id, r.ticker, str(r.date)): (r.copies, r.identical) for r in cleaning.load_duplicate_keys(raw).collect()}
    assert got == {(1, "A", str(D1)): (2, True), (2, "A", str(D2)): (2, False)}


def test_identical_copies_with_nan_and_null(spark):
    rows = [(9, T1, D1, "N", NAN, None, 1.0, 2.0, NAN)] * 3
    got = cleaning.load_duplicate_keys(spark.createDataFrame(rows, BAR_LOADS_SCHEMA)).collect()
    assert [(r.copies, r.identical) for r in got] == [(3, True)]


def test_revisions(raw):
    got = {(r.ticker, str(r.date)): r for r in cleaning.bar_revisions(raw).collect()}
    assert set(got) == {("A", str(D2)), ("A", str(D3))}
    a2 = got[("A", str(D2))]
    assert (a2.deliveries, a2.distinct_closes, a2.first_close, a2.last_close) == (3, 3, 11.0, 11.5)
    assert a2.change_pct == pytest.approx((11.5 / 11.0 - 1) * 100)
    assert got[("A", str(D3))].change_pct is None  # the first close was 0


def test_order_and_copies_do_not_matter(raw):
    doubled = raw.unionByName(raw).repartition(5)
    assert sorted(cleaning.clean_bars(doubled).collect()) == sorted(cleaning.clean_bars(raw).collect())


def test_reload_plan(spark):
    day = lambda n: dt.date(2025, 1, n)
    bar = lambda ticker, n, close: (1, T1, day(n), ticker, close, close, close, close, 1.0)
    # Made-up bars: the 4th and 5th are no sessions; A misses 2, 3 and 6 (3 was delivered without a close), then 8.
    rows = [bar("FULL", n, 1.0) for n in (1, 2, 3, 6, 7, 8, 9)] + [bar("A", n, 1.0) for n in (1, 7, 9)] + [bar("A", 3, NAN), bar("A", 4, NAN)]
    rows += [bar("LATE", 7, 1.0), bar("LATE", 2, None)]
    got = cleaning.reload_plan(spark.createDataFrame(rows, BAR_LOADS_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("A", day(2), day(7), 3, 1), ("A", day(8), day(9), 1, 0)]
    assert cleaning.reload_plan(spark.createDataFrame([], BAR_LOADS_SCHEMA)).count() == 0
