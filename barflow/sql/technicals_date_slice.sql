-- uses: technicals_table
-- The default range: the last 90 days before 2026-01-01.
SELECT * FROM technicals_table WHERE date BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'
