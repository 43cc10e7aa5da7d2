-- uses: watchlist_members_resolved, daily_returns
SELECT watchlist_id, ticker, date,
       CASE WHEN count(*) OVER w = 60 AND var_samp(b) OVER w <> 0 THEN covar_samp(r, b) OVER w / var_samp(b) OVER w END AS beta
FROM (
  SELECT m.watchlist_id, m.ticker, r.date, r.daily_return AS r, b.daily_return AS b
  FROM (SELECT DISTINCT watchlist_id, ticker FROM watchlist_members_resolved) AS m
  JOIN watchlists AS l ON l.watchlist_id = m.watchlist_id
  JOIN daily_returns AS r ON r.ticker = m.ticker AND r.daily_return IS NOT NULL
  JOIN daily_returns AS b ON b.ticker = l.benchmark AND b.date = r.date AND b.daily_return IS NOT NULL
) AS common
WINDOW w AS (PARTITION BY watchlist_id, ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
