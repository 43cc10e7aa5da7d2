-- uses: prices_table
SELECT ticker, max(date) AS last_date,
       round_even(arg_max(close, date) * 100.0, 0) / 100.0 + 0.0 AS current_price
FROM prices_table
GROUP BY ticker
