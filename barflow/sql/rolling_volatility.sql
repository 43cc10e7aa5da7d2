-- uses: daily_returns
SELECT date, ticker,
       CASE WHEN count(daily_return) OVER w = 30 THEN stddev_samp(daily_return) OVER w END * sqrt(252) AS rolling_volatility
FROM daily_returns
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
