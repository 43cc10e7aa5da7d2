-- uses: list_tickers
SELECT ticker, replace(replace(ticker, '.NS', ''), '^', '') AS display_name FROM list_tickers
