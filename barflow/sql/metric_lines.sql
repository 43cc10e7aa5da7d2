-- uses: summary_table
SELECT ticker,
       n || repeat(' ', greatest(0, 12 - length(n))) || ' | Price: ' || '₹' ||
       repeat(' ', greatest(0, 8 - length(p))) || p || ' | 1Y Return: ' ||
       repeat(' ', greatest(0, 6 - length(y))) || y || '% | RSI: ' ||
       repeat(' ', greatest(0, 5 - length(s))) || s || ' | MACD: ' ||
       macd_signal || repeat(' ', greatest(0, 8 - length(macd_signal))) || ' | Sharpe: ' ||
       repeat(' ', greatest(0, 5 - length(h))) || h || ' | Volatility: ' ||
       repeat(' ', greatest(0, 5 - length(v))) || v || '% | Signal: ' || signal_scorecard AS line
FROM (
  SELECT ticker, macd_signal, signal_scorecard,
         replace(replace(ticker, '.NS', ''), '^', '') AS n,
         coalesce(printf('%.1f', round_even(current_price * 10.0, 0) / 10.0 + 0.0), 'nan') AS p,
         coalesce(printf('%.1f', round_even(return_1y_pct * 10.0, 0) / 10.0 + 0.0), 'nan') AS y,
         coalesce(printf('%.1f', round_even(current_rsi * 10.0, 0) / 10.0 + 0.0), 'nan') AS s,
         coalesce(printf('%.2f', round_even(sharpe_ratio * 100.0, 0) / 100.0 + 0.0), 'nan') AS h,
         coalesce(printf('%.1f', round_even(annualised_volatility_pct * 10.0, 0) / 10.0 + 0.0), 'nan') AS v
  FROM summary_table
) AS f
