-- uses: risk_return
SELECT ticker, sharpe_ratio, CAST(rank() OVER (ORDER BY sharpe_ratio DESC NULLS LAST) AS BIGINT) AS rank
FROM risk_return
