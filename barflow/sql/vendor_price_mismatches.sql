-- uses: vendor_frames_to_bars, clean_bars
SELECT v.request_id, v.ticker, v.date, v.close AS vendor_close, c.close AS clean_close, v.close - c.close AS diff
FROM vendor_frames_to_bars AS v JOIN clean_bars AS c ON c.ticker = v.ticker AND c.date = v.date
WHERE abs(v.close - c.close) > greatest(0.005, 0.0001 * abs(c.close))
