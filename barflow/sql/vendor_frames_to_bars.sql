-- Vendor symbol of each struct column: idx ^IDX, idxmid ^IDXMID, arvela_ns ARVELA.NS,
-- korvanth_ns KORVANTH.NS, meldrix_ns MELDRIX.NS, ostraven_ns OSTRAVEN.NS,
-- pelluca_ns PELLUCA.NS, tiranbo_eq_ns TIRANBO-EQ.NS.
-- NaN is tested on the printed value: isnan misses some NaN bit patterns read from nested fields.
SELECT request_id, CAST(date AS DATE) AS date, ticker,
       CASE WHEN lower(CAST(bar.open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE bar.open END AS open,
       CASE WHEN lower(CAST(bar.high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE bar.high END AS high,
       CASE WHEN lower(CAST(bar.low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE bar.low END AS low,
       bar.close AS close,
       CASE WHEN bar.volume IS NULL OR lower(CAST(bar.volume AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE CAST(trunc(bar.volume) AS BIGINT) END AS volume
FROM (
  SELECT request_id, date, '^IDX' AS ticker, idx AS bar FROM vendor_frames
  UNION ALL SELECT request_id, date, '^IDXMID', idxmid FROM vendor_frames
  UNION ALL SELECT request_id, date, 'ARVELA.NS', arvela_ns FROM vendor_frames
  UNION ALL SELECT request_id, date, 'KORVANTH.NS', korvanth_ns FROM vendor_frames
  UNION ALL SELECT request_id, date, 'MELDRIX.NS', meldrix_ns FROM vendor_frames
  UNION ALL SELECT request_id, date, 'OSTRAVEN.NS', ostraven_ns FROM vendor_frames
  UNION ALL SELECT request_id, date, 'PELLUCA.NS', pelluca_ns FROM vendor_frames
  UNION ALL SELECT request_id, date, 'TIRANBO-EQ.NS', tiranbo_eq_ns FROM vendor_frames
) AS long_bars
WHERE bar IS NOT NULL AND bar.close IS NOT NULL AND lower(CAST(bar.close AS VARCHAR)) NOT LIKE '%nan%'
