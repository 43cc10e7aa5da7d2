-- uses: rolling_volatility, period_volatility, running_max_drawdown
SELECT v.date, v.ticker, v.rolling_volatility AS rolling_volatility_30d, p.annualised_volatility, d.max_drawdown
FROM rolling_volatility AS v
JOIN period_volatility AS p ON p.ticker = v.ticker AND p.date = v.date
JOIN running_max_drawdown AS d ON d.ticker = v.ticker AND d.date = v.date
WHERE v.ticker <> '^IDX'
