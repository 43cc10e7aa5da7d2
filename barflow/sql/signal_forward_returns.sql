-- uses: signal_history, rsi_zones, prices_table
SELECT k.indicator, k.signal, k.horizon, count(f.ret) AS signals, avg(f.ret) AS mean_return,
       CASE WHEN count(f.ret) > 0 THEN count(*) FILTER (WHERE f.ret > 0) / count(f.ret) END AS win_share
FROM (
  SELECT s.indicator, s.signal, h.horizon
  FROM (VALUES ('scorecard', 'BUY'), ('scorecard', 'HOLD'), ('scorecard', 'SELL'), ('macd_trend', 'Bullish'), ('macd_trend', 'Bearish'),
               ('rsi_zone', 'oversold'), ('rsi_zone', 'neutral'), ('rsi_zone', 'overbought')) AS s(indicator, signal),
       (VALUES (5), (20), (60)) AS h(horizon)
) AS k
LEFT JOIN (
  SELECT x.horizon, s.scorecard, s.macd_trend, z.zone,
         CASE WHEN x.close <> 0 THEN x.later / x.close - 1 END AS ret
  FROM (
    SELECT ticker, date, close, horizon, row_number() OVER w AS bar, lead(close, horizon) OVER w AS later
    FROM prices_table, (VALUES (5), (20), (60)) AS h(horizon)
    WINDOW w AS (PARTITION BY ticker, horizon ORDER BY date)
  ) AS x
  JOIN signal_history AS s ON s.ticker = x.ticker AND s.date = x.date
  JOIN rsi_zones AS z ON z.ticker = x.ticker AND z.date = x.date
  WHERE x.bar >= 50
) AS f ON f.horizon = k.horizon
      AND k.signal = CASE k.indicator WHEN 'scorecard' THEN f.scorecard WHEN 'macd_trend' THEN f.macd_trend ELSE f.zone END
GROUP BY k.indicator, k.signal, k.horizon
