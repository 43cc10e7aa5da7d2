-- uses: prices_table
SELECT ticker,
       CASE WHEN year_ago IS NULL OR year_ago = 0 THEN NULL
            ELSE round_even((close / year_ago - 1) * 100.0 * 100.0, 0) / 100.0 + 0.0 END AS return_1y_pct
FROM (
  SELECT ticker, close,
         lag(close, 251) OVER (PARTITION BY ticker ORDER BY date) AS year_ago,
         row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS from_end
  FROM prices_table
) AS t
WHERE from_end = 1
