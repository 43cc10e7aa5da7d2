SELECT ticker, date, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT close) AS BIGINT) AS distinct_closes,
       arg_min(close, (loaded_at, load_id, close)) AS first_close,
       arg_max(close, (loaded_at, load_id, close, coalesce(volume, -1e308))) AS last_close,
       CASE WHEN arg_min(close, (loaded_at, load_id, close)) = 0 THEN NULL
            ELSE (arg_max(close, (loaded_at, load_id, close, coalesce(volume, -1e308)))
                  / arg_min(close, (loaded_at, load_id, close)) - 1) * 100.0 END AS change_pct,
       min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM bar_loads
WHERE close IS NOT NULL AND NOT isnan(close)
GROUP BY ticker, date
HAVING count(DISTINCT close) >= 2
