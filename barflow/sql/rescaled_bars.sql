-- Current bars times the factors of the actions after them that their load lacks.
WITH kept AS (
  SELECT b.*, coalesce(r.end_date, CAST(b.loaded_at AS DATE)) AS load_end FROM (
    SELECT *, row_number() OVER (
             PARTITION BY ticker, date
             ORDER BY loaded_at DESC, load_id DESC, close DESC, volume DESC NULLS LAST,
                      open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM bar_loads WHERE close IS NOT NULL AND NOT isnan(close)
  ) AS b LEFT JOIN load_runs AS r ON r.load_id = b.load_id
  WHERE b.rn = 1
), actions AS (SELECT DISTINCT ticker, ex_date, kind, factor FROM corporate_actions),
factors AS (
  SELECT k.ticker, k.date, product(a.factor) AS factor, coalesce(product(a.factor) FILTER (WHERE a.kind = 'split'), 1.0) AS splits
  FROM kept AS k JOIN actions AS a ON a.ticker = k.ticker AND a.ex_date > k.date AND a.ex_date >= k.load_end AND a.ex_date < DATE '2026-01-01'
  GROUP BY k.ticker, k.date
)
SELECT k.date, k.ticker,
       CASE WHEN isnan(open) THEN NULL ELSE open END * coalesce(factor, 1.0) AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END * coalesce(factor, 1.0) AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END * coalesce(factor, 1.0) AS low,
       close * coalesce(factor, 1.0) AS close,
       CASE WHEN volume IS NULL OR isnan(volume) THEN NULL ELSE CAST(round(trunc(volume) / coalesce(splits, 1.0)) AS BIGINT) END AS volume,
       coalesce(factor, 1.0) AS factor
FROM kept AS k LEFT JOIN factors AS f ON f.ticker = k.ticker AND f.date = k.date
