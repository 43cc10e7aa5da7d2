-- uses: indicator_averages, moving_averages, daily_returns, drawdown_series, prices_table
-- Summary inputs of every ticker, benchmark indices included.
SELECT l.ticker, l.close, l.year_ago, l.rsi_14, l.macd, l.macd_signal, l.ma_50,
       r.v AS annualised_volatility_pct, r.a AS annualised_return_pct, d.min_drawdown
FROM (
  SELECT i.ticker, i.close, i.rsi_14, i.macd, i.macd_signal, m.ma_50,
         lag(i.close, 251) OVER (PARTITION BY i.ticker ORDER BY i.date) AS year_ago,
         row_number() OVER (PARTITION BY i.ticker ORDER BY i.date DESC) AS from_end
  FROM indicator_averages AS i JOIN moving_averages AS m ON m.ticker = i.ticker AND m.date = i.date
) AS l
JOIN (
  SELECT ticker,
         round_even(stddev_samp(daily_return) * sqrt(252) * 100.0 * 100.0, 0) / 100.0 + 0.0 AS v,
         round_even(avg(daily_return) * 252.0 * 100.0 * 100.0, 0) / 100.0 + 0.0 AS a
  FROM daily_returns GROUP BY ticker
) AS r ON r.ticker = l.ticker
JOIN (SELECT ticker, min(drawdown) AS min_drawdown FROM drawdown_series GROUP BY ticker) AS d ON d.ticker = l.ticker
WHERE l.from_end = 1
