-- uses: technicals_table
-- The default chart: the first stock of the picker.
SELECT date, bb_upper, bb_lower, ma_50, ma_200
FROM technicals_table
WHERE ticker = (SELECT min(ticker) FROM technicals_table)
