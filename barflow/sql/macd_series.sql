-- uses: indicator_averages
SELECT date, ticker, macd, macd_signal, macd_hist FROM indicator_averages
