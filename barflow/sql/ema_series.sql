-- uses: prices_table
WITH RECURSIVE s AS (
  SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS bar FROM prices_table
), e AS (
  SELECT ticker, bar, close AS ema FROM s WHERE bar = 1
  UNION ALL
  SELECT s.ticker, s.bar, (1 - 2.0::DOUBLE / 13) * e.ema + (2.0::DOUBLE / 13) * s.close
  FROM e JOIN s ON s.ticker = e.ticker AND s.bar = e.bar + 1
)
SELECT s.date, s.ticker, CASE WHEN s.bar >= 12 THEN e.ema END AS ema
FROM s JOIN e ON e.ticker = s.ticker AND e.bar = s.bar
