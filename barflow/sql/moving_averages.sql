-- uses: prices_table
SELECT date, ticker,
       CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS ma_50,
       CASE WHEN count(close) OVER w200 = 200 THEN avg(close) OVER w200 END AS ma_200
FROM prices_table
WINDOW w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)
