SELECT r.load_id, r.watchlist_id, r.status,
       CAST(count(b.load_id) AS BIGINT) AS rows,
       CAST(count(DISTINCT b.ticker) AS BIGINT) AS distinct_tickers,
       CAST(count(b.load_id) - count(DISTINCT CASE WHEN b.load_id IS NOT NULL THEN (b.ticker, b.date) END) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE b.load_id IS NOT NULL AND (b.close IS NULL OR isnan(b.close))) AS BIGINT) AS missing_close_rows,
       CAST(count(*) FILTER (WHERE b.date < r.start_date OR b.date >= r.end_date) AS BIGINT) AS outside_rows,
       min(b.date) AS first_date, max(b.date) AS last_date
FROM load_runs AS r LEFT JOIN bar_loads AS b ON b.load_id = r.load_id
GROUP BY r.load_id, r.watchlist_id, r.status
