-- uses: prices_table
SELECT date, ticker, peak, CASE WHEN peak = 0 THEN NULL ELSE (close - peak) / peak END AS drawdown
FROM (
  SELECT date, ticker, close,
         max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM prices_table
) AS p
