-- uses: daily_returns, watchlist_members_resolved
WITH daily AS (
  SELECT m.watchlist_id, r.date, avg(r.daily_return) AS p
  FROM (SELECT DISTINCT watchlist_id, ticker FROM watchlist_members_resolved) AS m JOIN daily_returns AS r ON r.ticker = m.ticker
  WHERE r.daily_return IS NOT NULL GROUP BY ALL
), valued AS (
  SELECT *, product(1.0 + p) OVER (PARTITION BY watchlist_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS value FROM daily
), fallen AS (
  SELECT *, value / greatest(1.0, max(value) OVER (PARTITION BY watchlist_id ORDER BY date ROWS UNBOUNDED PRECEDING)) - 1.0 AS drawdown FROM valued
), figures AS (
  SELECT watchlist_id, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
         round_even((product(1.0 + p) - 1.0) * 10000.0, 0) / 100.0 + 0.0 AS total_return_pct,
         round_even(stddev_samp(p) * sqrt(252) * 10000.0, 0) / 100.0 + 0.0 AS v,
         round_even(avg(p) * 252.0 * 10000.0, 0) / 100.0 + 0.0 AS a,
         round_even(min(drawdown) * 10000.0, 0) / 100.0 + 0.0 AS max_drawdown_pct
  FROM fallen GROUP BY watchlist_id
)
SELECT f.watchlist_id, CAST(f.days AS BIGINT) AS days, f.total_return_pct, f.v AS annualised_volatility_pct, f.a AS annualised_return_pct,
       CASE WHEN f.v = 0 THEN NULL ELSE round_even((f.a / 100.0 - coalesce(w.risk_free_rate, 0.06)) / (f.v / 100.0) * 100.0, 0) / 100.0 + 0.0 END AS sharpe_ratio,
       f.max_drawdown_pct,
       (SELECT round_even((product(1.0 + b.daily_return) - 1.0) * 10000.0, 0) / 100.0 + 0.0 FROM daily_returns AS b
        WHERE b.ticker = w.benchmark AND b.daily_return IS NOT NULL AND b.date BETWEEN f.first_date AND f.last_date) AS benchmark_return_pct
FROM figures AS f JOIN watchlists AS w ON w.watchlist_id = f.watchlist_id
