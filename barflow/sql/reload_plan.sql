-- uses: clean_bars
-- Missed sessions of each ticker, gathered into runs of consecutive session numbers.
SELECT ticker, min(date) AS start_date, CAST(max(date) + INTERVAL 1 DAY AS DATE) AS end_date, count(*) AS sessions,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM bar_loads AS b WHERE b.ticker = missed.ticker AND b.date = missed.date)) AS without_close
FROM (
  SELECT t.ticker, s.date, s.number - row_number() OVER (PARTITION BY t.ticker ORDER BY s.date) AS run
  FROM (SELECT ticker, min(date) AS first, max(date) AS last FROM clean_bars GROUP BY ticker) AS t
  JOIN (SELECT date, row_number() OVER (ORDER BY date) AS number FROM (SELECT DISTINCT date FROM clean_bars) AS d) AS s
    ON s.date > t.first AND s.date < t.last
  WHERE NOT EXISTS (SELECT 1 FROM clean_bars AS c WHERE c.ticker = t.ticker AND c.date = s.date)
) AS missed
GROUP BY ticker, run
