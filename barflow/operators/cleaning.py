"""From raw deliveries to one current bar per ticker and session, plus the audits around it.

A (ticker, date) can arrive in many loads; later loads may revise it, and
a load may repeat rows.  The current bar of a key is its row with the
latest ``loaded_at``, then the largest ``load_id``; inside one load the
largest close, then the largest volume, wins.  All of these jobs are
aggregations keyed on (ticker, date) or on the load, so Spark combines
repeated rows map-side before the shuffle and a hot ticker (an index that
arrives with every load) never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.numeric import nan_to_null, ratio_minus_one, whole_number

KEY = ("ticker", "date")
# Fields compared, in order, to pick the current row of a key.  The price
# fields at the end only make the pick deterministic between rows that tie
# on everything that matters.
PICK_ORDER = ("loaded_at", "load_id", "close", "volume", "open", "high", "low")


def has_close(c: str = "close"):
    """True when the close is neither NULL nor NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def current_rows(raw: DataFrame) -> DataFrame:
    """The winning raw row of each (ticker, date) with a close, still in raw form.

    ``max`` over a struct compares its fields in order, which is exactly the
    pick order; being an aggregate it is combined map-side per key.
    """
    pick = F.max(F.struct(*[F.col(c) for c in PICK_ORDER])).alias("w")
    return (
        raw.where(has_close())
        .groupBy(*KEY)
        .agg(pick)
        .select(*KEY, *[F.col(f"w.{c}").alias(c) for c in PICK_ORDER])
    )


def to_bars(rows: DataFrame, *more: str) -> DataFrame:
    """Bars schema from raw-shaped rows: NaN prices become NULL, volume a whole number; ``more`` columns stay."""
    return rows.select(
        "date",
        "ticker",
        nan_to_null("open").alias("open"),
        nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"),
        nan_to_null("close").alias("close"),
        whole_number("volume").alias("volume"),
        *more,
    )


def clean_bars(raw: DataFrame) -> DataFrame:
    """One current bar per (ticker, date): latest delivery wins, bars without a close dropped.

    Tickers are kept exactly as delivered; high and low are not repaired.
    """
    return to_bars(current_rows(raw))


def rejected_bar_rows(raw: DataFrame) -> DataFrame:
    """Every raw row that :func:`clean_bars` does not keep, with the reason.

    ``missing_close`` for a NULL or NaN close; ``duplicate`` for a row of the
    same load as its key's kept row (extra exact copies of the kept row
    included); ``superseded`` for a row of another load.  Output rows plus
    clean rows equal the raw row count.

    One sort of each key's rows puts the kept row first, so every raw row
    travels once and no key has to fit into memory.
    """
    valid = has_close()
    first = Window.partitionBy(*KEY).orderBy(valid.desc(), *[F.col(c).desc() for c in PICK_ORDER])
    placed = raw.select(*KEY, *PICK_ORDER, F.row_number().over(first).alias("place"), F.first("load_id").over(first).alias("kept_load"))
    reason = (
        F.when(~valid, F.lit("missing_close"))
        .when(F.col("load_id") == F.col("kept_load"), F.lit("duplicate"))
        .otherwise(F.lit("superseded"))
    )
    return placed.where(~valid | (F.col("place") > 1)).select(
        "load_id", "loaded_at", "date", "ticker", nan_to_null("close").alias("close"), reason.alias("reason")
    )


def load_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys delivered more than once inside one load, with whether the copies are identical.

    Copies are identical when the smallest and largest whole row agree
    (NULL agrees with NULL and NaN with NaN under Spark's ordering).
    """
    whole = F.struct(*[F.col(c) for c in raw.columns])
    return (
        raw.groupBy("load_id", "ticker", "date")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(whole).alias("lo"), F.max(whole).alias("hi"))
        .where(F.col("copies") >= 2)
        .select(
            "load_id", "ticker", "date", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
        )
    )


def bar_revisions(raw: DataFrame) -> DataFrame:
    """Sessions whose close changed between deliveries: first and current close, and the change."""
    valid = raw.where(has_close())
    agg = valid.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("close").alias("distinct_closes"),
        F.min(F.struct("loaded_at", "load_id", "close")).alias("first"),
        F.max(F.struct(*[F.col(c) for c in PICK_ORDER])).alias("last"),
    )
    return agg.where(F.col("distinct_closes") >= 2).select(
        "ticker",
        "date",
        "deliveries",
        "distinct_closes",
        F.col("first.close").alias("first_close"),
        F.col("last.close").alias("last_close"),
        (ratio_minus_one("last.close", "first.close") * F.lit(100.0)).alias("change_pct"),
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("last.loaded_at").alias("last_loaded_at"),
    )


def load_run_audit(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """What each load attempt delivered against what it asked for.

    Raw rows are first reduced per (load, ticker, date), then per load, so
    the distinct counts need no second pass; runs without rows keep zeros.
    """
    per_key = raw.groupBy("load_id", "ticker", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~has_close()).alias("missing"),
    )
    asked = runs.select("load_id", "start_date", "end_date")
    per_key = per_key.join(asked, "load_id").withColumn(
        "outside",
        F.when(
            (F.col("date") < F.col("start_date")) | (F.col("date") >= F.col("end_date")), F.col("n")
        ).otherwise(F.lit(0)),
    )
    per_ticker = per_key.groupBy("load_id", "ticker").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("missing").alias("missing"),
        F.sum("outside").alias("outside"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    per_load = per_ticker.groupBy("load_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_tickers"),
        F.sum("keys").alias("keys"),
        F.sum("missing").alias("missing_close_rows"),
        F.sum("outside").alias("outside_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    zero = F.lit(0).cast("bigint")
    return runs.select("load_id", "watchlist_id", "status").join(per_load, "load_id", "left").select(
        "load_id",
        "watchlist_id",
        "status",
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce(F.col("distinct_tickers").cast("bigint"), zero).alias("distinct_tickers"),
        F.coalesce((F.col("rows") - F.col("keys")).cast("bigint"), zero).alias("duplicate_rows"),
        F.coalesce(F.col("missing_close_rows").cast("bigint"), zero).alias("missing_close_rows"),
        F.coalesce(F.col("outside_rows").cast("bigint"), zero).alias("outside_rows"),
        "first_date",
        "last_date",
    )


def combined_deliveries(raw: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Loader rows with a close and vendor-frame bars in one long table, tagged by source."""
    loader = raw.where(has_close()).select(
        F.lit("loader").alias("source"),
        F.col("load_id").alias("batch_id"),
        "date",
        "ticker",
        nan_to_null("open").alias("open"),
        nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"),
        "close",
        whole_number("volume").alias("volume"),
    )
    vendor = vendor_bars.select(
        F.lit("vendor").alias("source"),
        F.col("request_id").alias("batch_id"),
        "date",
        "ticker",
        "open",
        "high",
        "low",
        "close",
        "volume",
    )
    return loader.unionByName(vendor)


def vendor_price_mismatches(vendor_bars: DataFrame, bars: DataFrame) -> DataFrame:
    """Vendor rows whose close differs from the clean close beyond max(0.005, 0.01% of it)."""
    clean = bars.select("ticker", "date", F.col("close").alias("clean_close"))
    joined = vendor_bars.select("request_id", "ticker", "date", F.col("close").alias("vendor_close"))
    diff = F.col("vendor_close") - F.col("clean_close")
    tolerance = F.greatest(F.lit(0.005), F.lit(0.0001) * F.abs(F.col("clean_close")))
    return (
        joined.join(clean, ["ticker", "date"])
        .where(F.abs(diff) > tolerance)
        .select("request_id", "ticker", "date", "vendor_close", "clean_close", diff.alias("diff"))
    )


def reload_plan(raw: DataFrame) -> DataFrame:
    """Runs of sessions that a ticker lacks between its first and last bar, as ranges to request again.

    Sessions are the dates on which any ticker has a bar.  ``end_date`` is the
    day after the run's last session, as requests exclude their end, and
    ``without_close`` counts its sessions that were delivered, but with no close.

    Deliveries are combined per ticker and date before they are shuffled.  The
    list of sessions is no longer than the calendar, so one task numbers it.
    """
    days = raw.groupBy(*KEY).agg(F.max(has_close()).alias("has_bar"))
    calendar = Window.orderBy("date")
    sessions = days.where("has_bar").select("date").distinct().select(
        "date",
        F.row_number().over(calendar).alias("number"),
        F.lag("date").over(calendar).alias("previous"),
        F.lead("date").over(calendar).alias("following"),
    )
    by_date = Window.partitionBy("ticker").orderBy("date")
    # Each bar starts a stretch that reaches to the ticker's next bar.
    stretches = (
        days.join(sessions, "date")
        .withColumn("stretch", F.count_if("has_bar").over(by_date))
        .where("stretch > 0")
        .groupBy("ticker", "stretch")
        .agg(F.min(F.struct("number", "previous", "following")).alias("bar"), F.count_if(~F.col("has_bar")).alias("without_close"))
        .withColumn("next", F.lead("bar").over(Window.partitionBy("ticker").orderBy("stretch")))
    )
    return stretches.where("next.number - bar.number > 1").select(
        "ticker",
        F.col("bar.following").alias("start_date"),
        F.date_add("next.previous", 1).alias("end_date"),
        (F.col("next.number") - F.col("bar.number") - 1).cast("bigint").alias("sessions"),
        "without_close",
    )
