-- uses: summary_table
SELECT ticker, current_price, return_1y_pct, signal_scorecard FROM summary_table
