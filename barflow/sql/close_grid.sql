-- uses: prices_table
-- Every ticker with bars on the union calendar of all of them; gaps NULL.
SELECT d.date, t.ticker, p.close
FROM (SELECT DISTINCT date FROM prices_table) AS d
CROSS JOIN (SELECT DISTINCT ticker FROM prices_table) AS t
LEFT JOIN prices_table AS p ON p.date = d.date AND p.ticker = t.ticker
