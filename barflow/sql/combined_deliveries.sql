-- uses: vendor_frames_to_bars
SELECT 'loader' AS source, load_id AS batch_id, date, ticker,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       close,
       CASE WHEN volume IS NULL OR isnan(volume) THEN NULL ELSE CAST(trunc(volume) AS BIGINT) END AS volume
FROM bar_loads WHERE close IS NOT NULL AND NOT isnan(close)
UNION ALL
SELECT 'vendor', request_id, date, ticker, open, high, low, close, volume FROM vendor_frames_to_bars
