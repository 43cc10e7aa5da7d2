-- uses: clean_bars
SELECT m.watchlist_id, m.ticker, m.resolved, m.copies,
       m.resolved IN (SELECT ticker FROM clean_bars) AS has_bars,
       (count(*) OVER (PARTITION BY m.watchlist_id, m.resolved) > 1 OR m.copies > 1) AS repeated
FROM (
  SELECT watchlist_id, ticker, upper(trim(ticker)) AS resolved, CAST(count(*) AS BIGINT) AS copies
  FROM watchlist_members GROUP BY watchlist_id, ticker
) AS m
