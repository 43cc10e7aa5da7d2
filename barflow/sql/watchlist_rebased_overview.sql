-- uses: rebased_prices, watchlist_tickers
SELECT w.watchlist_id, w.ticker, r.date, r.rebased, w.is_benchmark
FROM watchlist_tickers AS w JOIN rebased_prices AS r ON r.ticker = w.ticker
