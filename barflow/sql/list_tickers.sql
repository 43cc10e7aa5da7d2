-- uses: prices_table
SELECT DISTINCT ticker FROM prices_table
