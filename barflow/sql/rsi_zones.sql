-- uses: indicator_averages
SELECT date, ticker, rsi_14,
       CASE WHEN rsi_14 IS NULL THEN NULL WHEN rsi_14 < 30 THEN 'oversold'
            WHEN rsi_14 > 70 THEN 'overbought' ELSE 'neutral' END AS zone
FROM indicator_averages
