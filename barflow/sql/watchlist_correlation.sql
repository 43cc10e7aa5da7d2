-- uses: prices_table, watchlist_members_resolved
WITH sel AS (
  SELECT m.watchlist_id, p.ticker, p.date, p.close
  FROM watchlist_members_resolved AS m JOIN prices_table AS p ON p.ticker = m.ticker
), grid AS (
  SELECT d.watchlist_id, d.date, t.ticker, s.close
  FROM (SELECT DISTINCT watchlist_id, date FROM sel) AS d
  JOIN (SELECT DISTINCT watchlist_id, ticker FROM sel) AS t ON t.watchlist_id = d.watchlist_id
  LEFT JOIN sel AS s ON s.watchlist_id = d.watchlist_id AND s.date = d.date AND s.ticker = t.ticker
), filled AS (
  SELECT watchlist_id, date, ticker,
         last_value(close IGNORE NULLS) OVER (PARTITION BY watchlist_id, ticker ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM grid
), r AS (
  SELECT watchlist_id, date, ticker,
         CASE WHEN lag(c) OVER w = 0 THEN NULL ELSE c / lag(c) OVER w - 1 END AS daily_return
  FROM filled WINDOW w AS (PARTITION BY watchlist_id, ticker ORDER BY date)
), kept AS (
  SELECT * FROM r WHERE (watchlist_id, date) IN (
    SELECT (watchlist_id, date) FROM r GROUP BY watchlist_id, date HAVING count(daily_return) = count(*))
)
SELECT a.watchlist_id, a.ticker AS ticker_a, b.ticker AS ticker_b,
       CASE WHEN count(*) < 2 OR var_samp(a.daily_return) = 0 OR var_samp(b.daily_return) = 0
                 OR isnan(corr(a.daily_return, b.daily_return)) THEN NULL
            ELSE round_even(corr(a.daily_return, b.daily_return) * 1000.0, 0) / 1000.0 + 0.0 END AS correlation
FROM kept AS a JOIN kept AS b ON a.watchlist_id = b.watchlist_id AND a.date = b.date
GROUP BY a.watchlist_id, a.ticker, b.ticker
