-- uses: drawdown_series
SELECT date, ticker,
       min(drawdown) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_drawdown
FROM drawdown_series
