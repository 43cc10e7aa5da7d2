-- uses: daily_returns
SELECT date, ticker,
       CASE WHEN daily_return IS NULL THEN NULL
            ELSE product(1 + daily_return) OVER (PARTITION BY ticker ORDER BY date
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 END AS cumulative_return
FROM daily_returns
