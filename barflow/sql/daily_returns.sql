-- uses: prices_table
SELECT date, ticker, close,
       CASE WHEN lag(close) OVER w = 0 THEN NULL ELSE close / lag(close) OVER w - 1 END AS daily_return
FROM prices_table
WINDOW w AS (PARTITION BY ticker ORDER BY date)
