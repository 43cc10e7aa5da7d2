"""barflow: equity price analytics on Spark.

Raw daily bars go in; clean bars, returns, indicators, risk figures,
correlations, watchlist reports and published tables come out.  Runnable
jobs are in :mod:`barflow.jobs`; the building blocks are in the
subpackages.
"""
