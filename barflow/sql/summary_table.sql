-- uses: latest_indicators, trailing_1y_return, risk_return, max_drawdown_pct
SELECT l.ticker,
       round_even(l.close * 100.0, 0) / 100.0 + 0.0 AS current_price,
       y.return_1y_pct,
       r.annualised_volatility_pct,
       r.sharpe_ratio,
       d.max_drawdown_pct,
       l.current_rsi,
       CASE WHEN l.macd > l.macd_signal THEN 'Bullish' ELSE 'Bearish' END AS macd_signal,
       CASE WHEN l.rsi_14 < 40 AND l.macd > l.macd_signal AND l.close > l.ma_50 THEN 'BUY'
            WHEN l.rsi_14 > 65 AND l.macd < l.macd_signal AND l.close < l.ma_50 THEN 'SELL'
            ELSE 'HOLD' END AS signal_scorecard
FROM latest_indicators AS l
JOIN trailing_1y_return AS y ON y.ticker = l.ticker
JOIN risk_return AS r ON r.ticker = l.ticker
JOIN max_drawdown_pct AS d ON d.ticker = l.ticker
