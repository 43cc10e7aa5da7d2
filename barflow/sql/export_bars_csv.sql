-- uses: prices_table
SELECT * FROM prices_table ORDER BY ticker, date
