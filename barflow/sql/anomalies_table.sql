-- uses: daily_returns
SELECT date, ticker, close,
       round_even(daily_return * 100.0 * 100.0, 0) / 100.0 + 0.0 AS daily_return_pct,
       CASE WHEN daily_return > 0 THEN 'Large gain' ELSE 'Large drop' END AS anomaly_type
FROM (
  SELECT *, stddev_samp(daily_return) OVER (PARTITION BY ticker) AS sd
  FROM daily_returns
  WHERE ticker <> '^IDX'
) AS r
WHERE daily_return IS NOT NULL AND abs(daily_return) > 2.0 * sd
ORDER BY date, ticker
