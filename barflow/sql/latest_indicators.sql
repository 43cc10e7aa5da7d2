-- uses: technicals_table, prices_table
SELECT t.ticker, t.date AS last_date, p.close, t.rsi_14,
       round_even(t.rsi_14 * 10.0, 0) / 10.0 + 0.0 AS current_rsi, t.macd, t.macd_signal, t.ma_50
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS from_end FROM technicals_table) AS t
JOIN prices_table AS p ON p.ticker = t.ticker AND p.date = t.date
WHERE t.from_end = 1
