-- uses: prices_table
SELECT s.ticker, CAST(count(*) AS BIGINT) AS bars,
       CAST(count(*) FILTER (WHERE b.date IS NULL) AS BIGINT) AS without_benchmark,
       (count(*) - count(*) FILTER (WHERE b.date IS NULL)) / count(*) * 100.0 AS coverage_pct
FROM prices_table AS s
LEFT JOIN (SELECT date FROM prices_table WHERE ticker = '^IDX') AS b ON b.date = s.date
WHERE s.ticker <> '^IDX'
GROUP BY s.ticker
