"""Raw deliveries to clean bars, and the per-series, per-ticker, correlation, watchlist and report operators."""
