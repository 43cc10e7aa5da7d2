-- uses: drawdown_series
SELECT ticker, round_even(min(drawdown) * 100.0 * 100.0, 0) / 100.0 + 0.0 AS max_drawdown_pct
FROM drawdown_series
GROUP BY ticker
