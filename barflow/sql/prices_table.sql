-- uses: clean_bars
-- The two-year lookback before 2026-01-01: 2024-01-02 <= date < 2026-01-01.
SELECT date, ticker, open, high, low, close, volume
FROM clean_bars
WHERE date >= DATE '2024-01-02' AND date < DATE '2026-01-01'
