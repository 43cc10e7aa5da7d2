-- uses: bar_revisions
-- Each delivery's close without the actions that its load includes tells rescaling from correction.
WITH actions AS (SELECT DISTINCT ticker, ex_date, kind, factor FROM corporate_actions),
deliveries AS (
  SELECT b.*, coalesce(r.end_date, CAST(b.loaded_at AS DATE)) AS load_end
  FROM bar_loads AS b LEFT JOIN load_runs AS r ON r.load_id = b.load_id
  WHERE b.close IS NOT NULL AND NOT isnan(b.close)
), ends AS (SELECT DISTINCT ticker, date, load_end FROM deliveries),
scales AS (
  SELECT e.ticker, e.date, e.load_end, count(a.factor) AS number, coalesce(product(a.factor), 1.0) AS scale
  FROM ends AS e LEFT JOIN actions AS a ON a.ticker = e.ticker AND a.ex_date > e.date AND a.ex_date < e.load_end
  GROUP BY ALL
), judged AS (
  SELECT d.ticker, d.date, min(number) AS fewest, max(number) AS most, min(close / scale) AS low, max(close / scale) AS high,
         arg_min(scale, (loaded_at, load_id, close)) AS first_scale, arg_max(scale, (loaded_at, load_id, close)) AS last_scale
  FROM deliveries AS d JOIN scales AS s ON s.ticker = d.ticker AND s.date = d.date AND s.load_end = d.load_end
  GROUP BY d.ticker, d.date
)
SELECT r.ticker, r.date,
       CASE WHEN fewest = most THEN 'correction' WHEN high - low <= 0.000001 * high THEN 'rescaling' ELSE 'both' END AS cause,
       last_scale / first_scale AS scale_change,
       CASE WHEN first_close <> 0 THEN round_even((last_close / first_close / (last_scale / first_scale) - 1.0) * 100.0 * 10000.0, 0) / 10000.0 + 0.0 END AS correction_pct
FROM bar_revisions AS r JOIN judged AS j ON j.ticker = r.ticker AND j.date = r.date
