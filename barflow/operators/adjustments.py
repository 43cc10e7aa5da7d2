"""Splits and dividends: bars on one price scale, and what changed a close between deliveries.

After a split or dividend the vendor multiplies all earlier prices by its
factor.  A load's prices include every action whose ex-date lies before the
load's end date, so bars of older loads stand on an older scale.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow import config
from barflow.functions.numeric import nan_to_null, round_half_even, whole_number
from barflow.operators.cleaning import KEY, PICK_ORDER, current_rows, has_close, to_bars

# Relative difference up to which two closes are the same but for their scale.
SAME_CLOSE = 0.000001
PRICES = ("open", "high", "low", "close")


def actions_by_ticker(actions: DataFrame) -> DataFrame:
    """(ticker, actions): each ticker's distinct actions in date order; a stock has a few dozen at most."""
    action = F.struct("ex_date", "kind", "factor")
    return actions.select("ticker", action.alias("a")).distinct().groupBy("ticker").agg(F.array_sort(F.collect_list("a")).alias("actions"))


def with_load_end(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows with the end date of their load; a load without a run ends on the day it landed."""
    ends = runs.groupBy("load_id").agg(F.max("end_date").alias("load_end"))
    return rows.join(ends, "load_id", "left").withColumn("load_end", F.coalesce("load_end", F.to_date("loaded_at")))


def _product(actions: Column) -> Column:
    return F.aggregate(actions, F.lit(1.0), lambda total, a: total * a.factor)


def _missing_factors(load_end: Column, as_of: _dt.date) -> tuple[Column, Column]:
    """Products of the later actions, and of the splits among them, that a load ending at ``load_end`` does not include."""
    later = lambda a: (a.ex_date > F.col("date")) & (a.ex_date >= load_end) & (a.ex_date < F.lit(as_of))
    missing = F.filter("actions", later)
    return tuple(F.coalesce(_product(x), F.lit(1.0)) for x in (missing, F.filter(missing, lambda a: a.kind == "split")))


def _split_volume(volume: Column, splits: Column) -> Column:
    return F.when(splits == 1, volume).otherwise(F.round(volume / splits).cast("bigint"))


def rescaled_bars(raw: DataFrame, runs: DataFrame, actions: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """The current bars with all prices on the scale of the last action before ``as_of``.

    ``factor`` is the product of the actions after a bar's date that its load
    does not include yet.  Splits among them change the volume the other way.
    """
    kept = with_load_end(current_rows(raw), runs)
    kept = kept.join(actions_by_ticker(actions), "ticker", "left")
    factor, splits = _missing_factors(F.col("load_end"), as_of)
    bars = to_bars(kept.select(*KEY, *PICK_ORDER, factor.alias("factor"), splits.alias("splits")), "factor", "splits")
    scaled = [(F.col(c) * F.col("factor")).alias(c) for c in PRICES]
    return bars.select("date", "ticker", *scaled, _split_volume(F.col("volume"), F.col("splits")).alias("volume"), "factor")


def repaired_bars(raw: DataFrame, runs: DataFrame, actions: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> DataFrame:
    """Bars whose every field comes from the latest delivery that holds a usable value, on one price scale.

    Deliveries without a finite close above 0 count for nothing; a session that
    has no other is left out.  Open, high and low must be finite and above 0,
    volume finite and not negative; where no delivery has such a value the field
    is NULL.  Fields of one bar may come from different loads, so each is
    rescaled by the actions that its own load lacks.  High and low delivered the
    wrong way round are exchanged.  ``close_replaced`` tells that the current
    close was unusable and an earlier one stands in for it.

    All fields are picked by one aggregate, combined before the shuffle.
    """
    usable = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) < float("inf")) & (F.col(c) > 0)
    valid = {c: usable(c) for c in PRICES} | {"volume": usable("volume") | (F.col("volume") == 0)}
    order = ("loaded_at", "load_id", "close", nan_to_null("volume").alias("ranked_volume"))
    picks = [F.max(F.when(usable("close") & known, F.struct(*order, F.col(c).alias("value"), "load_end"))).alias(c) for c, known in valid.items()]
    current = F.max(F.when(has_close(), F.struct("loaded_at", "load_id", "close"))).alias("current")
    kept = with_load_end(raw, runs).groupBy(*KEY).agg(*picks, current).where("close IS NOT NULL").join(actions_by_ticker(actions), "ticker", "left")
    scaled = {c: F.col(f"{c}.value") * _missing_factors(F.col(f"{c}.load_end"), as_of)[0] for c in PRICES}
    volume = _split_volume(whole_number("volume.value"), _missing_factors(F.col("volume.load_end"), as_of)[1])
    bars = kept.select(*KEY, *[x.alias(c) for c, x in scaled.items()], volume.alias("volume"), (F.col("current.close") != F.col("close.value")).alias("close_replaced"))
    swapped = F.col("high") < F.col("low")
    high, low = (F.when(swapped, F.col(b)).otherwise(F.col(a)).alias(a) for a, b in (("high", "low"), ("low", "high")))
    return bars.select("date", "ticker", "open", high, low, "close", "volume", "close_replaced")


def revision_causes(raw: DataFrame, runs: DataFrame, actions: DataFrame) -> DataFrame:
    """Whether a changed close was rescaled by a split or dividend, corrected by the vendor, or both.

    Each delivery's close is divided by the actions that its load includes.
    Deliveries of a session are first combined by the end date of their load,
    as the same actions apply to all of these.
    """
    rows = with_load_end(raw.where(has_close()), runs)
    per_end = rows.groupBy(*KEY, "load_end").agg(
        F.min("close").alias("low"),
        F.max("close").alias("high"),
        F.min(F.struct("loaded_at", "load_id", "close")).alias("first"),
        F.max(F.struct(*PICK_ORDER)).alias("last"),
    )
    applied = F.filter("actions", lambda a: (a.ex_date > F.col("date")) & (a.ex_date < F.col("load_end")))
    scaled = per_end.join(actions_by_ticker(actions), "ticker", "left").select(
        *KEY, "low", "high", "first", "last", F.coalesce(F.size(applied), F.lit(0)).alias("number"), F.coalesce(_product(applied), F.lit(1.0)).alias("scale"))
    keys = scaled.groupBy(*KEY).agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min("number").alias("fewest"),
        F.max("number").alias("most"),
        F.min(F.col("low") / F.col("scale")).alias("base_low"),
        F.max(F.col("high") / F.col("scale")).alias("base_high"),
        F.min(F.struct("first", "scale")).alias("first"),
        F.max(F.struct("last", "scale")).alias("last"),
    )
    change = F.col("last.scale") / F.col("first.scale")
    cause = (
        F.when(F.col("fewest") == F.col("most"), "correction")
        .when(F.col("base_high") - F.col("base_low") <= SAME_CLOSE * F.col("base_high"), "rescaling")
        .otherwise("both")
    )
    correction = (F.try_divide("last.last.close", "first.first.close") / change - 1) * 100
    return keys.where(F.col("low") < F.col("high")).select(*KEY, cause.alias("cause"), change.alias("scale_change"), round_half_even(correction, 4).alias("correction_pct"))
