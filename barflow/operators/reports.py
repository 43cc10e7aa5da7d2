"""Report-shaped views of the published tables: picker lists, KPI cards, chart series and text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import config
from barflow.functions.labels import display_ticker, macd_trend, rsi_zone, scorecard
from barflow.functions.numeric import col_of, round_half_even


def list_tickers(prices: DataFrame) -> DataFrame:
    """Distinct tickers, exactly as stored."""
    return prices.select("ticker").distinct()


def display_tickers(tickers: DataFrame) -> DataFrame:
    return tickers.select("ticker", display_ticker("ticker").alias("display_name"))


def kpi_table(summary: DataFrame) -> DataFrame:
    return summary.select("ticker", "current_price", "return_1y_pct", "signal_scorecard")


def band_series(technicals: DataFrame, ticker: str) -> DataFrame:
    """One ticker's Bollinger Bands and moving averages over time (exact match on the symbol)."""
    return technicals.where(F.col("ticker") == F.lit(ticker)).select(
        "date", "bb_upper", "bb_lower", "ma_50", "ma_200"
    )


def date_slice(table: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Rows with ``start <= date <= end``; apply after the windows so they keep their history."""
    return table.where(F.col("date").between(F.lit(start), F.lit(end)))


def rsi_zones(rsi: DataFrame, low: float = config.OVERSOLD_RSI, high: float = config.OVERBOUGHT_RSI) -> DataFrame:
    return rsi.select("date", "ticker", "rsi_14", rsi_zone("rsi_14", low, high).alias("zone"))


def pad_right(c: Column, width: int) -> Column:
    """Pad with spaces on the right to ``width`` characters; longer text is kept whole."""
    return F.concat(c, F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.length(c))))


def pad_left(c: Column, width: int) -> Column:
    return F.concat(F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(width) - F.length(c))), c)


def fixed(x: Column | str, decimals: int, width: int) -> Column:
    """Round half to even, print with exactly ``decimals`` places, left-pad to ``width``; NULL prints 'nan'."""
    x = col_of(x)
    text = F.format_string(f"%.{decimals}f", round_half_even(x, decimals))
    return pad_left(F.when(x.isNull(), F.lit("nan")).otherwise(text), width)


def metric_line(currency: Column | str = config.DEFAULT_CURRENCY) -> Column:
    """One text line of a summary row, for the commentary digest.

    ``currency`` is a literal symbol or a column (a watchlist's own symbol).
    """
    currency = F.lit(currency) if isinstance(currency, str) else currency
    return F.concat(
        pad_right(display_ticker("ticker"), 12),
        F.lit(" | Price: "),
        currency,
        fixed("current_price", 1, 8),
        F.lit(" | 1Y Return: "),
        fixed("return_1y_pct", 1, 6),
        F.lit("% | RSI: "),
        fixed("current_rsi", 1, 5),
        F.lit(" | MACD: "),
        pad_right(F.col("macd_signal"), 8),
        F.lit(" | Sharpe: "),
        fixed("sharpe_ratio", 2, 5),
        F.lit(" | Volatility: "),
        fixed("annualised_volatility_pct", 1, 5),
        F.lit("% | Signal: "),
        F.col("signal_scorecard"),
    )


def metric_lines(summary: DataFrame, currency: str = config.DEFAULT_CURRENCY) -> DataFrame:
    return summary.select("ticker", metric_line(currency).alias("line"))


def digests(lines: DataFrame) -> DataFrame:
    """Join each watchlist's lines in display order (position, then ticker) with newlines.

    One watchlist's lines are gathered in one task; a watchlist is a
    hand-kept list of stocks, so the group is small.
    """
    ordered = F.sort_array(F.collect_list(F.struct("position", "ticker", "line")))
    return lines.groupBy("watchlist_id").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.array_join(F.transform(ordered, lambda s: s["line"]), "\n").alias("digest"),
    )


SYSTEM_TEXT = "As a market analyst you explain a stock list's figures to its owner in plain prose."
REQUEST = (
    "In no more than 150 words, say how the market feels today and which stock stands out. "
    "Mention any warnings that the figures give, and close with one observation.\n\nFigures:\n"
)


def commentary_requests(digest_rows: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF, *more: str) -> DataFrame:
    """One language-model request per digest: title, system and user text, and sampling settings; ``more`` columns stay."""
    day = F.date_format(F.lit(as_of), "dd MMM yyyy")
    return digest_rows.select(
        "watchlist_id",
        F.concat(F.lit("Daily market commentary - "), day).alias("title"),
        F.lit(SYSTEM_TEXT).alias("system_text"),
        F.concat(F.lit(REQUEST), F.col("digest")).alias("user_text"),
        F.lit(400).cast("int").alias("max_tokens"),
        F.lit(0.3).alias("temperature"),
        *more,
    )


COMMENTARY_SCHEMA = "watchlist_id bigint, title string, commentary string, error string"


def market_commentary(requests: DataFrame, complete) -> DataFrame:
    """Send each request row to a language model and keep its reply.

    ``complete(system_text, user_text, max_tokens, temperature) -> str`` is
    the caller's client for a hosted model; it runs on the executors, one
    partition of requests at a time, so the calls spread over the cluster.
    A failed call leaves ``commentary`` NULL and records the error, so one
    failure does not lose the other watchlists' replies.
    """
    import pandas as pd

    def call(batches):
        for pdf in batches:
            texts, errors = [], []
            for row in pdf.itertuples(index=False):
                try:
                    texts.append(complete(row.system_text, row.user_text, int(row.max_tokens), float(row.temperature)))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame(
                {"watchlist_id": pdf["watchlist_id"], "title": pdf["title"], "commentary": texts, "error": errors}
            )

    return requests.mapInPandas(call, COMMENTARY_SCHEMA)
