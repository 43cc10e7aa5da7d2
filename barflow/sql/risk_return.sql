-- uses: daily_returns
SELECT ticker, v AS annualised_volatility_pct, a AS annualised_return_pct,
       CASE WHEN v IS NULL OR v = 0 THEN NULL
            ELSE round_even((a / 100.0 - 0.06) / (v / 100.0) * 100.0, 0) / 100.0 + 0.0 END AS sharpe_ratio
FROM (
  SELECT ticker,
         round_even(stddev_samp(daily_return) * sqrt(252) * 100.0 * 100.0, 0) / 100.0 + 0.0 AS v,
         round_even(avg(daily_return) * 252.0 * 100.0 * 100.0, 0) / 100.0 + 0.0 AS a
  FROM daily_returns
  WHERE ticker <> '^IDX'
  GROUP BY ticker
) AS r
