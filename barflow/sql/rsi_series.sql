-- uses: indicator_averages
SELECT date, ticker, rsi_14 FROM indicator_averages
