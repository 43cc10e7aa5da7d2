-- One current bar per (ticker, date): latest loaded_at, then largest load_id,
-- then largest close and volume; bars without a close are dropped.
SELECT date, ticker,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       close,
       CASE WHEN volume IS NULL OR isnan(volume) THEN NULL ELSE CAST(trunc(volume) AS BIGINT) END AS volume
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY ticker, date
           ORDER BY loaded_at DESC, load_id DESC, close DESC, volume DESC NULLS LAST,
                    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  FROM bar_loads
  WHERE close IS NOT NULL AND NOT isnan(close)
) AS ranked
WHERE rn = 1
