-- uses: daily_returns
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month,
       CASE WHEN count(daily_return) = 0 THEN NULL ELSE product(1 + daily_return) - 1 END AS monthly_return
FROM daily_returns
GROUP BY ALL
