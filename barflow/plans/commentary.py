"""The table of commentary requests, whose replies are written from outside.

A job stores each watchlist's request for a day.  Whoever calls the language
model reads the rows without a reply and stores what came back.  Running the
job again keeps a reply as long as its request stays the same.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.plans import dated

TABLE = "market_commentary"
SCHEMA = (
    "watchlist_id bigint, as_of date, digest string, title string, system_text string, user_text string, "
    "max_tokens int, temperature double, reply string"
)
COLUMNS = [field.split(" ")[0] for field in SCHEMA.split(", ")]


def stored(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """All stored requests, or those of one date."""
    return dated.read_dates(spark, root, TABLE, SCHEMA, None if as_of is None else [as_of]).select(*COLUMNS)


def store_requests(requests: DataFrame, root: str, as_of: _dt.date) -> None:
    """Make ``requests`` (with their digest) the rows of ``as_of``; unchanged ones keep their reply."""
    before = stored(requests.sparkSession, root, as_of).select("watchlist_id", F.col("user_text").alias("asked"), "reply")
    rows = requests.join(before, "watchlist_id", "left").withColumn("reply", F.when(F.col("asked") == F.col("user_text"), F.col("reply")))
    dated.replace_dates(rows.withColumn("as_of", F.lit(as_of)).select(*COLUMNS), root, TABLE, [as_of])


def store_replies(replies: DataFrame, root: str) -> None:
    """Store replies, rows (watchlist_id, as_of, reply), without the white space around them.

    A reply without a stored request is ignored.  Of several for one request
    the last in alphabetical order is taken.
    """
    spark = replies.sparkSession
    # One value for each day that was answered.
    dates = [r["as_of"] for r in replies.select("as_of").distinct().collect()]
    text = F.regexp_replace("reply", r"(?U)^\s+|\s+$", "")
    new = replies.groupBy("watchlist_id", "as_of").agg(F.max(text).alias("new"))
    rows = dated.read_dates(spark, root, TABLE, SCHEMA, dates).join(new, ["watchlist_id", "as_of"], "left")
    dated.replace_dates(rows.withColumn("reply", F.coalesce("new", "reply")).select(*COLUMNS), root, TABLE, dates)
