"""The delivery stream that keeps bars, daily returns and the summary current."""
