-- uses: watchlist_summary
SELECT watchlist_id, CAST(count(*) AS BIGINT) AS stocks, string_agg(line, chr(10) ORDER BY position, ticker) AS digest
FROM (
  SELECT s.watchlist_id, s.position, s.ticker,
         n || repeat(' ', greatest(0, 12 - length(n))) || ' | Price: ' || w.currency_symbol ||
         repeat(' ', greatest(0, 8 - length(p))) || p || ' | 1Y Return: ' ||
         repeat(' ', greatest(0, 6 - length(y))) || y || '% | RSI: ' ||
         repeat(' ', greatest(0, 5 - length(r))) || r || ' | MACD: ' ||
         s.macd_signal || repeat(' ', greatest(0, 8 - length(s.macd_signal))) || ' | Sharpe: ' ||
         repeat(' ', greatest(0, 5 - length(h))) || h || ' | Volatility: ' ||
         repeat(' ', greatest(0, 5 - length(v))) || v || '% | Signal: ' || s.signal_scorecard AS line
  FROM (
    SELECT *,
           replace(replace(ticker, '.NS', ''), '^', '') AS n,
           coalesce(printf('%.1f', round_even(current_price * 10.0, 0) / 10.0 + 0.0), 'nan') AS p,
           coalesce(printf('%.1f', round_even(return_1y_pct * 10.0, 0) / 10.0 + 0.0), 'nan') AS y,
           coalesce(printf('%.1f', round_even(current_rsi * 10.0, 0) / 10.0 + 0.0), 'nan') AS r,
           coalesce(printf('%.2f', round_even(sharpe_ratio * 100.0, 0) / 100.0 + 0.0), 'nan') AS h,
           coalesce(printf('%.1f', round_even(annualised_volatility_pct * 10.0, 0) / 10.0 + 0.0), 'nan') AS v
    FROM watchlist_summary
  ) AS s
  JOIN watchlists AS w ON w.watchlist_id = s.watchlist_id
) AS lines
GROUP BY watchlist_id
