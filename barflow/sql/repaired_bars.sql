-- Every field from the latest delivery with a usable value, times the factors its load lacks.
WITH deliveries AS (
  SELECT b.*, coalesce(r.end_date, CAST(b.loaded_at AS DATE)) AS load_end
  FROM bar_loads AS b LEFT JOIN load_runs AS r ON r.load_id = b.load_id
  WHERE b.close > 0 AND isfinite(b.close)
), fields AS (
  SELECT *, 'open' AS field, open AS value FROM deliveries WHERE open > 0 AND isfinite(open)
  UNION ALL SELECT *, 'high', high FROM deliveries WHERE high > 0 AND isfinite(high)
  UNION ALL SELECT *, 'low', low FROM deliveries WHERE low > 0 AND isfinite(low)
  UNION ALL SELECT *, 'close', close FROM deliveries
  UNION ALL SELECT *, 'volume', volume FROM deliveries WHERE volume >= 0 AND isfinite(volume)
), picked AS (
  SELECT ticker, date, field, value, load_end FROM fields
  QUALIFY row_number() OVER (
    PARTITION BY ticker, date, field
    ORDER BY loaded_at DESC, load_id DESC, close DESC, CASE WHEN isnan(volume) THEN NULL ELSE volume END DESC NULLS LAST, value DESC) = 1
), actions AS (SELECT DISTINCT ticker, ex_date, kind, factor FROM corporate_actions),
factors AS (
  SELECT p.ticker, p.date, p.field, product(a.factor) AS factor, product(a.factor) FILTER (WHERE a.kind = 'split') AS splits
  FROM picked AS p JOIN actions AS a ON a.ticker = p.ticker AND a.ex_date > p.date AND a.ex_date >= p.load_end AND a.ex_date < DATE '2026-01-01'
  GROUP BY ALL
), scaled AS (
  SELECT p.ticker, p.date, p.field,
         CASE WHEN p.field = 'volume' THEN round(trunc(value) / coalesce(splits, 1.0)) ELSE value * coalesce(factor, 1.0) END AS value
  FROM picked AS p LEFT JOIN factors AS f ON f.ticker = p.ticker AND f.date = p.date AND f.field = p.field
), bars AS (
  SELECT date, ticker, max(value) FILTER (WHERE field = 'open') AS open, max(value) FILTER (WHERE field = 'high') AS high,
         max(value) FILTER (WHERE field = 'low') AS low, max(value) FILTER (WHERE field = 'close') AS close,
         CAST(max(value) FILTER (WHERE field = 'volume') AS BIGINT) AS volume
  FROM scaled GROUP BY date, ticker
), latest AS (
  SELECT ticker, date, close FROM bar_loads WHERE close IS NOT NULL AND NOT isnan(close)
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY loaded_at DESC, load_id DESC, close DESC) = 1
)
SELECT b.date, b.ticker, b.open, CASE WHEN b.high < b.low THEN b.low ELSE b.high END AS high,
       CASE WHEN b.high < b.low THEN b.high ELSE b.low END AS low, b.close, b.volume,
       NOT (l.close > 0 AND isfinite(l.close)) AS close_replaced
FROM bars AS b JOIN latest AS l ON l.ticker = b.ticker AND l.date = b.date
