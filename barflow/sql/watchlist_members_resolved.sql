SELECT watchlist_id, upper(trim(ticker)) AS ticker, min(position) AS position
FROM watchlist_members
GROUP BY ALL
