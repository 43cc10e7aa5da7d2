-- Closes of the lookback that are new or differ from those known on 2025-12-01.
WITH ranked AS (
  SELECT ticker, date, close, loaded_at <= TIMESTAMP '2025-12-01' AS known, loaded_at, load_id FROM bar_loads
  WHERE close IS NOT NULL AND NOT isnan(close) AND date >= DATE '2026-01-01' - 730 AND date < DATE '2026-01-01'
), now AS (
  SELECT ticker, date, close FROM ranked
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, load_id DESC, close DESC) = 1
), before AS (
  SELECT ticker, date, close FROM ranked WHERE known
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, load_id DESC, close DESC) = 1
)
SELECT n.ticker, count(*) FILTER (WHERE b.ticker IS NULL) AS added, count(*) FILTER (WHERE b.ticker IS NOT NULL) AS changed, min(n.date) AS first_date
FROM now AS n LEFT JOIN before AS b ON b.ticker = n.ticker AND b.date = n.date
WHERE b.ticker IS NULL OR b.close <> n.close
GROUP BY n.ticker
