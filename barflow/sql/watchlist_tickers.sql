-- A watchlist's tickers: distinct members (trimmed, upper-cased) plus its benchmark.
SELECT watchlist_id, ticker, bool_or(is_benchmark) AS is_benchmark
FROM (
  SELECT watchlist_id, upper(trim(ticker)) AS ticker, false AS is_benchmark FROM watchlist_members
  UNION ALL
  SELECT watchlist_id, benchmark, true FROM watchlists
) AS t
GROUP BY watchlist_id, ticker
