-- uses: returns_table
SELECT date, ticker,
       CASE WHEN count(r) OVER w = 60 AND var_samp(b) OVER w <> 0
            THEN covar_samp(r, b) OVER w / var_samp(b) OVER w END AS beta
FROM (
  SELECT date, ticker,
         CASE WHEN daily_return IS NOT NULL AND benchmark_return IS NOT NULL THEN daily_return END AS r,
         CASE WHEN daily_return IS NOT NULL AND benchmark_return IS NOT NULL THEN benchmark_return END AS b
  FROM returns_table
) AS x
WINDOW w AS (PARTITION BY ticker, r IS NULL ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
