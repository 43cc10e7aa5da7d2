-- uses: clean_bars
SELECT * FROM clean_bars
