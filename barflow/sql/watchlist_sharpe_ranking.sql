-- uses: watchlist_members_resolved, daily_returns
SELECT watchlist_id, ticker, annualised_volatility_pct, annualised_return_pct, sharpe_ratio,
       CAST(rank() OVER (PARTITION BY watchlist_id ORDER BY sharpe_ratio DESC NULLS LAST) AS BIGINT) AS rank
FROM (
  SELECT m.watchlist_id, m.ticker, r.v AS annualised_volatility_pct, r.a AS annualised_return_pct,
         CASE WHEN r.v IS NULL OR r.v = 0 THEN NULL
              ELSE round_even((r.a / 100.0 - coalesce(w.risk_free_rate, 0.06)) / (r.v / 100.0) * 100.0, 0) / 100.0 + 0.0
         END AS sharpe_ratio
  FROM watchlist_members_resolved AS m
  JOIN watchlists AS w ON w.watchlist_id = m.watchlist_id
  JOIN (
    SELECT ticker,
           round_even(stddev_samp(daily_return) * sqrt(252) * 100.0 * 100.0, 0) / 100.0 + 0.0 AS v,
           round_even(avg(daily_return) * 252.0 * 100.0 * 100.0, 0) / 100.0 + 0.0 AS a
    FROM daily_returns GROUP BY ticker
  ) AS r ON r.ticker = m.ticker
) AS s
