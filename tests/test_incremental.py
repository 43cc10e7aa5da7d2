"""Tables updated load by load against tables computed from all loads at once."""

import datetime as dt

from pyspark.sql import functions as F

from barflow.config import RefreshParams
from barflow.plans import incremental, refresh, tables
from barflow.sources import tables as src
from tests.compare import differences

TIMES = [dt.datetime(2025, 11, 3, tzinfo=dt.timezone.utc), dt.datetime(2025, 12, 20, tzinfo=dt.timezone.utc), None]


def test_updated_tables_equal_a_full_refresh(spark, small_dir, scratch):
    raw = src.read_bar_loads(spark, small_dir)
    for until in TIMES:
        incremental.refresh(spark, raw, f"{scratch}/a", until=until)
    refresh.refresh(spark, raw, f"{scratch}/b")
    for name, whole in refresh.read_tables(spark, f"{scratch}/b").items():
        updated = incremental.read_table(spark, f"{scratch}/a", name)
        assert updated.columns == whole.columns
        assert not differences(updated.collect(), whole.collect()), name
    assert incremental.refresh(spark, raw, f"{scratch}/a").isEmpty()


RAW = "load_id bigint, loaded_at timestamp, date date, ticker string, open double, high double, low double, close double, volume double"


def test_only_changed_closes_are_reported_and_other_buckets_stay(spark, scratch):
    """Prices are made up."""
    row = lambda load, day, ticker, close, volume=1.0: (load, dt.datetime(2025, 6, load), dt.date(2025, 5, day), ticker, None, None, None, close, volume)
    first = [row(1, day, ticker, 10.0 + day) for ticker in ("A", "B", "C", "^IDX") for day in (1, 2, 3)]
    later = [row(2, 2, "A", 50.0), row(2, 4, "A", 14.0), row(2, 3, "B", 13.0, 9.0), row(2, 3, "C", None), row(2, 3, "C", 13.0)]
    incremental.refresh(spark, spark.createDataFrame(first, RAW), scratch)
    stored = lambda ticker: {r[0] for r in incremental.read_table(spark, scratch, "risk").where(F.col("ticker") == ticker).select("_metadata.file_path").collect()}
    files = stored("C")
    changes = incremental.refresh(spark, spark.createDataFrame(first + later, RAW), scratch)
    assert [tuple(r) for r in incremental.changed_tickers(changes).collect()] == [("A", 1, 1, dt.date(2025, 5, 2))]
    assert stored("C") == files
    prices = {(r.ticker, r.date.day): (r.close, r.volume) for r in incremental.read_table(spark, scratch, "prices").collect()}
    assert len(prices) == 13 and prices["A", 2] == (50.0, 1) and prices["B", 3] == (13.0, 9)
