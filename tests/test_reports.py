"""Text outputs: metric lines, digests and commentary requests, on rows built here."""

import datetime as dt

from barflow import jobs
from barflow.operators import reports

SUMMARY_DDL = (
    "ticker string, current_price double, return_1y_pct double, annualised_volatility_pct double, "
    "sharpe_ratio double, max_drawdown_pct double, current_rsi double, macd_signal string, signal_scorecard string"
)


def test_metric_line_pads_without_cutting_and_prints_nan(spark):
    rows = [
        ("AB-CDEF.NS", 1234.567, None, 12.3456, 0.125, -5.0, 55.55, "Bullish", "HOLD"),
        ("^VERYLONGINDEXNAME", 22000.0, -3.25, 9.95, None, 0.0, None, "Bearish", "SELL"),
    ]
    summary = spark.createDataFrame(rows, SUMMARY_DDL)
    lines = {r.ticker: r.line for r in reports.metric_lines(summary, "$").collect()}
    assert lines["AB-CDEF.NS"] == (
        "AB-CDEF      | Price: $  1234.6 | 1Y Return:    nan% | RSI:  55.6 | MACD: Bullish  "
        "| Sharpe:  0.12 | Volatility:  12.3% | Signal: HOLD"
    )
    assert lines["^VERYLONGINDEXNAME"].startswith("VERYLONGINDEXNAME | Price: $ 22000.0 | 1Y Return:   -3.2%")
    assert "| RSI:   nan |" in lines["^VERYLONGINDEXNAME"] and "| Sharpe:   nan |" in lines["^VERYLONGINDEXNAME"]


def test_commentary_requests(spark, small_dir):
    digests = {r.watchlist_id: r.digest for r in jobs.watchlist_digests(spark, small_dir).collect()}
    requests = jobs.commentary_requests(spark, small_dir, as_of=dt.date(2026, 1, 1)).collect()
    assert {r.watchlist_id for r in requests} == set(digests)
    for r in requests:
        assert "01 Jan 2026" in r.title
        assert digests[r.watchlist_id] in r.user_text
        assert "150 words" in r.user_text and "analyst" in r.system_text
        assert (r.max_tokens, r.temperature) == (400, 0.3)
