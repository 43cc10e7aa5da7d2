-- uses: daily_returns, cumulative_returns
SELECT r.date, r.ticker, r.daily_return, c.cumulative_return, b.daily_return AS benchmark_return,
       r.daily_return - b.daily_return AS alpha
FROM daily_returns AS r
JOIN cumulative_returns AS c ON c.ticker = r.ticker AND c.date = r.date
LEFT JOIN (SELECT date, daily_return FROM daily_returns WHERE ticker = '^IDX') AS b ON b.date = r.date
WHERE r.ticker <> '^IDX'
