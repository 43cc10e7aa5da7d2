"""Bars mended from earlier deliveries; all prices are made up."""

import datetime as dt

from barflow.operators import adjustments

DAY = dt.date(2025, 3, 3)
RAW = "load_id bigint, loaded_at timestamp, date date, ticker string, open double, high double, low double, close double, volume double"
RUNS = "load_id bigint, end_date date"
ACTIONS = "ticker string, ex_date date, kind string, factor double"
NAN, INF = float("nan"), float("inf")


def test_fields_come_from_the_latest_usable_delivery_on_its_own_scale(spark):
    at = lambda day: dt.datetime(2025, 3, day, 12)
    rows = [
        # Before the split: twice the later price.  Its open is the only usable one.
        (1, at(4), DAY, "A", 20.0, 24.0, 18.0, 22.0, 100.0),
        (2, at(10), DAY, "A", NAN, 9.0, 12.0, 11.0, None),
        (3, at(11), DAY, "A", 5.0, 5.0, 5.0, 0.0, 7.0),
        (3, at(11), DAY, "B", 1.0, 1.0, 1.0, INF, 7.0),
        (3, at(11), DAY, "C", None, 0.0, -1.0, 3.0, 0.0),
    ]
    runs = [(1, dt.date(2025, 3, 4)), (2, dt.date(2025, 3, 10)), (3, dt.date(2025, 3, 11))]
    actions = [("A", dt.date(2025, 3, 6), "split", 0.5)] * 2
    frames = spark.createDataFrame(rows + rows[:2], RAW), spark.createDataFrame(runs, RUNS), spark.createDataFrame(actions, ACTIONS)
    found = {r.ticker: tuple(r)[2:] for r in adjustments.repaired_bars(*frames).collect()}
    assert found == {"A": (10.0, 12.0, 9.0, 11.0, 200, True), "C": (None, None, None, 3.0, 0, False)}
