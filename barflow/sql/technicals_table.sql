-- uses: indicator_averages, bollinger_bands, moving_averages
SELECT i.date, i.ticker, i.rsi_14, i.macd, i.macd_signal, i.macd_hist,
       b.bb_upper, b.bb_mid, b.bb_lower, m.ma_50, m.ma_200
FROM indicator_averages AS i
JOIN bollinger_bands AS b ON b.ticker = i.ticker AND b.date = i.date
JOIN moving_averages AS m ON m.ticker = i.ticker AND m.date = i.date
WHERE i.ticker <> '^IDX'
