-- uses: prices_table
-- RSI and MACD by the plain recursion e[t] = (1 - a) * e[t-1] + a * x[t], one bar per step.
WITH RECURSIVE s AS (
  SELECT ticker, date, close,
         row_number() OVER w AS bar,
         CASE WHEN close - lag(close) OVER w > 0 THEN close - lag(close) OVER w ELSE 0.0 END AS gain,
         CASE WHEN lag(close) OVER w - close > 0 THEN lag(close) OVER w - close ELSE 0.0 END AS loss
  FROM prices_table
  WINDOW w AS (PARTITION BY ticker ORDER BY date)
), e AS (
  SELECT ticker, bar, gain AS g, loss AS l, close AS fast, close AS slow FROM s WHERE bar = 1
  UNION ALL
  SELECT s.ticker, s.bar,
         (1 - 1.0::DOUBLE / 14) * e.g + (1.0::DOUBLE / 14) * s.gain,
         (1 - 1.0::DOUBLE / 14) * e.l + (1.0::DOUBLE / 14) * s.loss,
         (1 - 2.0::DOUBLE / 13) * e.fast + (2.0::DOUBLE / 13) * s.close,
         (1 - 2.0::DOUBLE / 27) * e.slow + (2.0::DOUBLE / 27) * s.close
  FROM e JOIN s ON s.ticker = e.ticker AND s.bar = e.bar + 1
), m AS (
  SELECT s.ticker, s.date, s.close, s.bar, e.g, e.l,
         CASE WHEN s.bar >= 26 THEN e.fast - e.slow END AS macd
  FROM s JOIN e ON e.ticker = s.ticker AND e.bar = s.bar
), sig AS (
  SELECT ticker, bar, macd AS signal FROM m WHERE bar = 26
  UNION ALL
  SELECT m.ticker, m.bar, (1 - 2.0::DOUBLE / 10) * sig.signal + (2.0::DOUBLE / 10) * m.macd
  FROM sig JOIN m ON m.ticker = sig.ticker AND m.bar = sig.bar + 1
)
SELECT m.date, m.ticker, m.close,
       CASE WHEN m.bar >= 14 THEN CASE WHEN m.l = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + m.g / m.l) END END AS rsi_14,
       m.macd,
       CASE WHEN m.bar >= 34 THEN sig.signal END AS macd_signal,
       m.macd - CASE WHEN m.bar >= 34 THEN sig.signal END AS macd_hist
FROM m LEFT JOIN sig ON sig.ticker = m.ticker AND sig.bar = m.bar
