-- uses: watchlist_members_resolved, ticker_figures
SELECT m.watchlist_id, m.position, m.ticker,
       round_even(f.close * 100.0, 0) / 100.0 + 0.0 AS current_price,
       CASE WHEN f.year_ago IS NULL OR f.year_ago = 0 THEN NULL
            ELSE round_even((f.close / f.year_ago - 1) * 100.0 * 100.0, 0) / 100.0 + 0.0 END AS return_1y_pct,
       f.annualised_volatility_pct,
       CASE WHEN f.annualised_volatility_pct IS NULL OR f.annualised_volatility_pct = 0 THEN NULL
            ELSE round_even((f.annualised_return_pct / 100.0 - coalesce(w.risk_free_rate, 0.06))
                            / (f.annualised_volatility_pct / 100.0) * 100.0, 0) / 100.0 + 0.0 END AS sharpe_ratio,
       round_even(f.min_drawdown * 100.0 * 100.0, 0) / 100.0 + 0.0 AS max_drawdown_pct,
       round_even(f.rsi_14 * 10.0, 0) / 10.0 + 0.0 AS current_rsi,
       CASE WHEN f.macd > f.macd_signal THEN 'Bullish' ELSE 'Bearish' END AS macd_signal,
       CASE WHEN f.rsi_14 < 40 AND f.macd > f.macd_signal AND f.close > f.ma_50 THEN 'BUY'
            WHEN f.rsi_14 > 65 AND f.macd < f.macd_signal AND f.close < f.ma_50 THEN 'SELL'
            ELSE 'HOLD' END AS signal_scorecard
FROM watchlist_members_resolved AS m
JOIN watchlists AS w ON w.watchlist_id = m.watchlist_id
JOIN ticker_figures AS f ON f.ticker = m.ticker
