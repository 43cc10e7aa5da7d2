"""Window operators against pandas on random multi-ticker series, built here."""

import math

import numpy as np
import pandas as pd
import pytest

from barflow.operators import series
from tests.conftest import series_rows


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(11)
    rows = []
    for t, n in [("A", 260), ("B", 31), ("C", 19), ("D", 420)]:
        closes = 50 * np.exp(np.cumsum(rng.normal(0, 0.02, n)))
        rows += series_rows(t, closes)
    pdf = pd.DataFrame(rows, columns=["ticker", "date", "close"])
    return spark.createDataFrame(pdf), pdf.sort_values(["ticker", "date"]).reset_index(drop=True)


def expected(pdf):
    g = pdf.groupby("ticker")["close"]
    out = pdf.copy()
    out["daily_return"] = g.pct_change()
    r = out.groupby("ticker")["daily_return"]
    out["rolling_vol"] = r.transform(lambda s: s.rolling(30, min_periods=30).std()) * math.sqrt(252)
    out["period_vol"] = r.transform("std") * math.sqrt(252)
    out["ma_50"] = g.transform(lambda s: s.rolling(50, min_periods=50).mean())
    out["ma_200"] = g.transform(lambda s: s.rolling(200, min_periods=200).mean())
    out["bb_mid"] = g.transform(lambda s: s.rolling(20, min_periods=20).mean())
    out["bb_sd"] = g.transform(lambda s: s.rolling(20, min_periods=20).std(ddof=0))
    out["peak"] = g.cummax()
    out["drawdown"] = (out["close"] - out["peak"]) / out["peak"]
    out["max_drawdown"] = out.groupby("ticker")["drawdown"].cummin()
    return out


def test_windows_match_pandas(frame):
    df, pdf = frame
    df = series.with_daily_return(df)
    df = df.withColumns({"rolling_vol": series.rolling_volatility(), "period_vol": series.period_volatility()})
    df = series.with_moving_averages(df)
    df = series.with_bollinger(df)
    df = series.with_running_max_drawdown(series.with_drawdown(df))
    got = df.toPandas().sort_values(["ticker", "date"]).reset_index(drop=True)
    want = expected(pdf)
    got["bb_sd"] = (got["bb_upper"] - got["bb_mid"]) / 2
    for col in ["daily_return", "rolling_vol", "period_vol", "ma_50", "ma_200", "bb_mid", "bb_sd", "peak", "drawdown", "max_drawdown"]:
        a = got[col].to_numpy(dtype=float)
        b = want[col].to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), col
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-9, atol=1e-12), col
