-- uses: prices_table
SELECT date, ticker,
       CASE WHEN first_value(close) OVER w = 0 THEN NULL ELSE close / first_value(close) OVER w * 100.0 END AS rebased
FROM prices_table
WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
