-- Versions of each bar: the winner of every load time, without repeats of the version before it.
WITH winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY ticker, date, loaded_at
             ORDER BY load_id DESC, close DESC, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM bar_loads WHERE close IS NOT NULL AND NOT isnan(close)
  ) AS ranked WHERE rn = 1
), bars AS (
  SELECT ticker, date, loaded_at,
         {'open': CASE WHEN isnan(open) THEN NULL ELSE open END, 'high': CASE WHEN isnan(high) THEN NULL ELSE high END,
          'low': CASE WHEN isnan(low) THEN NULL ELSE low END, 'close': close,
          'volume': CASE WHEN volume IS NULL OR isnan(volume) THEN NULL ELSE CAST(trunc(volume) AS BIGINT) END} AS bar
  FROM winners
), versions AS (
  SELECT ticker, date, loaded_at, bar FROM (
    SELECT *, row_number() OVER w AS n, lag(bar) OVER w AS before FROM bars WINDOW w AS (PARTITION BY ticker, date ORDER BY loaded_at)
  ) AS ordered WHERE n = 1 OR bar IS DISTINCT FROM before
)
SELECT ticker, date, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY ticker, date ORDER BY loaded_at) AS valid_to,
       bar.open AS open, bar.high AS high, bar.low AS low, bar.close AS close, bar.volume AS volume
FROM versions
