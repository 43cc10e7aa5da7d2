"""Tables that later runs add to or correct.  Prices, files and replies are made up for these tests."""

import datetime as dt
import os

import pytest

from barflow import jobs
from barflow.plans import commentary, merge
from barflow.sources import tables as src
from barflow.sources import vendor
from barflow.streaming import bars as stream

DAY = dt.date(2025, 12, 1)


def test_replies_stay_until_their_request_changes(spark, scratch):
    def requests(*texts):
        rows = [(k, "digest", "title", "system", text, 400, 0.3) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "watchlist_id bigint, digest string, title string, system_text string, user_text string, max_tokens int, temperature double")

    replies = lambda day: {r.watchlist_id: r.reply for r in commentary.stored(spark, scratch, day).collect()}
    other = DAY + dt.timedelta(1)
    commentary.store_requests(requests("a", "b", "c"), scratch, DAY)
    commentary.store_requests(requests("a"), scratch, other)
    answers = [(0, DAY, " calm\n"), (1, DAY, " busy"), (9, DAY, "nobody asked")]
    commentary.store_replies(spark.createDataFrame(answers, "watchlist_id bigint, as_of date, reply string"), scratch)
    assert replies(DAY) == {0: "calm", 1: "busy", 2: None} and replies(other) == {0: None}
    commentary.store_requests(requests("a", "changed"), scratch, DAY)
    assert replies(DAY) == {0: "calm", 1: None} and commentary.stored(spark, scratch).count() == 3


def test_a_load_with_corrected_prices_is_merged_again(spark, scratch):
    def load(close):
        return spark.createDataFrame([(1, dt.datetime(2025, 12, 2), DAY, "A", 1.0, 1.0, 1.0, close, 5.0)], src.BAR_LOADS_SCHEMA)

    merge.merge_loads(spark, load(100.0), scratch)
    merge.merge_loads(spark, load(101.0), scratch)
    assert [r.close for r in merge.stored_bars(spark, scratch).collect()] == [101.0]
    assert merge.merge_loads(spark, load(101.0), scratch) == 2


def test_streams_over_no_deliveries_are_empty(spark, scratch):
    spark.createDataFrame([], src.BAR_LOADS_SCHEMA).write.parquet(os.path.join(scratch, "bar_loads.parquet"))
    for k, job in enumerate([jobs.stream_bar_loads, jobs.stream_daily_returns, jobs.stream_latest_summary, jobs.stream_bar_loads_partial]):
        assert job(spark, scratch, root=os.path.join(scratch, str(k))).isEmpty()


def test_vendor_fields_are_found_by_name(spark, scratch):
    files = {
        "a.csv": "Date,Ticker,Open,High,Low,Close,Volume\n2025-12-01 00:00:00,^IDX,1,,0.5,2.25,10.0\n2025-12-01 00:00:00,^IDX,1,,0.5,2.25,10.0\n2025-12-02 00:00:00,^IDX,1,2,1,,10\n",
        "b.csv": "Volume,Note,Close,Low,High,Open,Ticker,Date\n,\"late, twice\",7,6,8,6.5,M&M-B.NS,2025-12-03 00:00:00\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    first = (DAY, "^IDX", 1.0, None, 0.5, 2.25, 10)
    assert sorted(map(tuple, vendor.import_csv(spark, scratch).collect())) == [first, first, (dt.date(2025, 12, 3), "M&M-B.NS", 6.5, 8.0, 6.0, 7.0, None)]
    with open(os.path.join(scratch, "c.csv"), "w") as file:
        file.write("Date,Ticker,Close\n")
    with pytest.raises(vendor.NoVendorRows, match="High, Low, Open, Volume"):
        vendor.import_csv(spark, scratch)
