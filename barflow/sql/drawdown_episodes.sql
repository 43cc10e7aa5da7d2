-- uses: prices_table
WITH bars AS (
  SELECT ticker, date, close,
         max(close) OVER run AS peak,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS bar
  FROM prices_table
  WINDOW run AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), seg AS (
  SELECT *, sum(CASE WHEN close >= peak THEN 1 ELSE 0 END)
              OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM bars
), episodes AS (
  SELECT ticker, segment,
         arg_min(date, date) AS peak_date, arg_min(close, date) AS peak_close, arg_min(bar, date) AS peak_bar,
         arg_min(date, (close, date)) AS trough_date, arg_min(close, (close, date)) AS trough_close,
         arg_min(bar, (close, date)) AS trough_bar,
         count(*) FILTER (WHERE close < peak) AS under
  FROM seg GROUP BY ticker, segment
), linked AS (
  SELECT *, lead(peak_date) OVER (PARTITION BY ticker ORDER BY segment) AS recovery_date,
            lead(peak_bar) OVER (PARTITION BY ticker ORDER BY segment) AS recovery_bar
  FROM episodes
)
SELECT ticker, peak_date, peak_close, trough_date, trough_close,
       CASE WHEN peak_close = 0 THEN NULL
            ELSE round_even((trough_close / peak_close * 100.0 - 100.0) * 100.0, 0) / 100.0 + 0.0 END AS depth_pct,
       recovery_date,
       CAST(trough_bar - peak_bar AS BIGINT) AS bars_to_trough,
       CAST(recovery_bar - peak_bar AS BIGINT) AS bars_to_recovery
FROM linked
WHERE under > 0
