-- uses: watchlist_bars, anomalies_table, watchlist_summary, watchlist_correlation, watchlist_members_resolved
WITH stocks AS (
  SELECT DISTINCT m.watchlist_id, m.ticker FROM watchlist_members_resolved AS m JOIN watchlists AS w ON w.watchlist_id = m.watchlist_id
  WHERE m.ticker <> w.benchmark
), bars AS (
  SELECT watchlist_id, count(*) AS rows FROM watchlist_bars AS b WHERE EXISTS (SELECT 1 FROM stocks AS s WHERE s.watchlist_id = b.watchlist_id AND s.ticker = b.ticker)
  GROUP BY watchlist_id
), counts AS (
  SELECT watchlist_id, 'prices' AS table_name, count(*) AS rows FROM watchlist_bars GROUP BY watchlist_id
  UNION ALL SELECT watchlist_id, name, rows FROM bars CROSS JOIN (VALUES ('returns'), ('technicals'), ('risk')) AS t(name)
  UNION ALL SELECT watchlist_id, 'summary', count(*) FROM watchlist_summary GROUP BY watchlist_id
  UNION ALL SELECT watchlist_id, 'correlation', count(*) FROM watchlist_correlation GROUP BY watchlist_id
  UNION ALL SELECT s.watchlist_id, 'anomalies', count(*) FROM stocks AS s JOIN anomalies_table AS a ON a.ticker = s.ticker GROUP BY s.watchlist_id
)
SELECT w.watchlist_id, t.name AS table_name, CAST(coalesce(c.rows, 0) AS BIGINT) AS row_count
FROM watchlists AS w
CROSS JOIN (VALUES ('prices'), ('returns'), ('technicals'), ('risk'), ('summary'), ('correlation'), ('anomalies')) AS t(name)
LEFT JOIN counts AS c ON c.watchlist_id = w.watchlist_id AND c.table_name = t.name
