-- uses: close_grid
WITH filled AS (
  SELECT date, ticker,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM close_grid
), r AS (
  SELECT date, ticker, CASE WHEN lag(c) OVER w = 0 THEN NULL ELSE c / lag(c) OVER w - 1 END AS daily_return
  FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, ticker, daily_return FROM r
WHERE date IN (SELECT date FROM r GROUP BY date HAVING count(daily_return) = count(*))
