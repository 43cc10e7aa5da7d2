-- Every raw row except the one kept per (ticker, date), with the reason.
SELECT load_id, loaded_at, date, ticker,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN close IS NULL OR isnan(close) THEN 'missing_close'
            WHEN load_id = kept_load THEN 'duplicate'
            ELSE 'superseded' END AS reason
FROM (
  SELECT *,
         row_number() OVER w AS rn,
         first_value(load_id) OVER w AS kept_load
  FROM bar_loads
  WINDOW w AS (PARTITION BY ticker, date
               ORDER BY (close IS NOT NULL AND NOT isnan(close)) DESC, loaded_at DESC, load_id DESC,
                        close DESC, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
                        low DESC NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
) AS ranked
WHERE NOT (rn = 1 AND close IS NOT NULL AND NOT isnan(close))
