-- uses: daily_returns
SELECT date, ticker,
       stddev_samp(daily_return) OVER (PARTITION BY ticker) * sqrt(252) AS annualised_volatility
FROM daily_returns
