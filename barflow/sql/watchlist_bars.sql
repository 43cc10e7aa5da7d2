-- uses: prices_table, watchlist_tickers
SELECT w.watchlist_id, w.ticker, p.date, p.close, w.is_benchmark
FROM watchlist_tickers AS w JOIN prices_table AS p ON p.ticker = w.ticker
