-- uses: watchlist_tickers
SELECT w.watchlist_id, w.ticker, l.last_loaded_at,
       l.last_loaded_at IS NULL OR TIMESTAMPTZ '2026-01-01 00:00:00+00' - l.last_loaded_at > INTERVAL 20 HOUR AS stale
FROM watchlist_tickers AS w
LEFT JOIN (
  SELECT ticker, max(loaded_at) AS last_loaded_at FROM bar_loads
  WHERE loaded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY ticker
) AS l ON l.ticker = w.ticker
