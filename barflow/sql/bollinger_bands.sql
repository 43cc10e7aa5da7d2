-- uses: prices_table
SELECT date, ticker,
       mid + 2.0 * sd AS bb_upper, mid AS bb_mid, mid - 2.0 * sd AS bb_lower
FROM (
  SELECT date, ticker,
         CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mid,
         CASE WHEN count(close) OVER w = 20 THEN stddev_pop(close) OVER w END AS sd
  FROM prices_table
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) AS b
