"""Column expressions: rounding, NaN handling, labels and text formatting."""

from barflow.functions.labels import anomaly_type, display_ticker, macd_trend, rsi_zone, scorecard
from barflow.functions.numeric import nan_to_null, ratio_minus_one, round_half_even, whole_number

__all__ = [
    "anomaly_type",
    "display_ticker",
    "macd_trend",
    "nan_to_null",
    "ratio_minus_one",
    "round_half_even",
    "rsi_zone",
    "scorecard",
    "whole_number",
]
