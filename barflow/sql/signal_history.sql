-- uses: technicals_table, prices_table
SELECT t.date, t.ticker,
       CASE WHEN t.macd > t.macd_signal THEN 'Bullish' ELSE 'Bearish' END AS macd_trend,
       CASE WHEN t.rsi_14 < 40 AND t.macd > t.macd_signal AND p.close > t.ma_50 THEN 'BUY'
            WHEN t.rsi_14 > 65 AND t.macd < t.macd_signal AND p.close < t.ma_50 THEN 'SELL'
            ELSE 'HOLD' END AS scorecard
FROM technicals_table AS t JOIN prices_table AS p ON p.ticker = t.ticker AND p.date = t.date
