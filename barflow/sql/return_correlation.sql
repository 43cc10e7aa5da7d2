-- uses: aligned_returns
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
       CASE WHEN count(*) < 2 OR var_samp(a.daily_return) = 0 OR var_samp(b.daily_return) = 0
                 OR isnan(corr(a.daily_return, b.daily_return)) THEN NULL
            ELSE round_even(corr(a.daily_return, b.daily_return) * 1000.0, 0) / 1000.0 + 0.0 END AS correlation
FROM aligned_returns AS a JOIN aligned_returns AS b ON a.date = b.date
GROUP BY a.ticker, b.ticker
