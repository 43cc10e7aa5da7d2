"""Default parameters of the analytics.

Every job takes these as keyword arguments; the values here are the
defaults a daily refresh of an equity watchlist uses.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Benchmark index that stocks are compared against.
DEFAULT_BENCHMARK = "^IDX"
# Annual risk-free rate, as a fraction, used by the Sharpe ratio.
DEFAULT_RISK_FREE = 0.06
# Trading sessions per year, used to annualise daily figures.
PERIODS_PER_YEAR = 252
# End of the lookback (exclusive) and its length in calendar days.
DEFAULT_AS_OF = _dt.date(2026, 1, 1)
LOOKBACK_DAYS = 730
# Load-time age above which a ticker's bars count as stale.
MAX_AGE_HOURS = 20

# Indicator windows, in bars.
RSI_WINDOW = 14
MACD_FAST, MACD_SLOW, MACD_SIGNAL = 12, 26, 9
BOLLINGER_WINDOW, BOLLINGER_WIDTH = 20, 2.0
SMA_WINDOWS = (50, 200)
VOLATILITY_WINDOW = 30
# Bars between the last close and the close the one-year return starts from.
ONE_YEAR_STEPS = 251

# Scorecard limits on RSI, and the separate chart lines for RSI zones.
BUY_RSI, SELL_RSI = 40.0, 65.0
OVERSOLD_RSI, OVERBOUGHT_RSI = 30.0, 70.0
# Anomalies: a return beyond this many standard deviations of the series.
ANOMALY_SIGMAS = 2.0
# Currency symbol printed before prices in text digests.
DEFAULT_CURRENCY = "₹"


@dataclass(frozen=True)
class RefreshParams:
    """Parameters of one daily refresh.

    ``universe`` lists the stocks of the correlation matrix; ``None``
    means every ticker except the benchmark.
    """

    as_of: _dt.date = DEFAULT_AS_OF
    benchmark: str = DEFAULT_BENCHMARK
    risk_free: float = DEFAULT_RISK_FREE
    universe: tuple[str, ...] | None = field(default=None)

    def tag(self) -> str:
        """A short, stable name for this parameter set, used in output paths."""
        import hashlib

        text = repr((self.as_of.isoformat(), self.benchmark, self.risk_free, self.universe))
        return f"as_of={self.as_of.isoformat()}-{hashlib.sha1(text.encode()).hexdigest()[:10]}"
