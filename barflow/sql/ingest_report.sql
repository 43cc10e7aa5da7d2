-- uses: prices_table, watchlist_tickers
WITH per_ticker AS (
  SELECT w.watchlist_id, w.ticker, CAST(count(p.date) AS BIGINT) AS bars, min(p.date) AS first_date, max(p.date) AS last_date
  FROM watchlist_tickers AS w LEFT JOIN prices_table AS p ON p.ticker = w.ticker
  GROUP BY w.watchlist_id, w.ticker
)
SELECT * FROM per_ticker
UNION ALL
SELECT watchlist_id, NULL, CAST(sum(bars) AS BIGINT), min(first_date), max(last_date) FROM per_ticker GROUP BY watchlist_id
