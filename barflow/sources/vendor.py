"""Long bars from the vendor's wide grouped frame and from its exported CSV files.

The vendor answers a request with one row per session and one struct
column per requested symbol.  A symbol the request did not include has a
NULL struct; a symbol with no session that day has NaN in every field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.numeric import nan_to_null, whole_number

# Vendor symbol of each struct column of the wide frame, in column order.
VENDOR_SYMBOLS = {
    "idx": "^IDX",
    "idxmid": "^IDXMID",
    "arvela_ns": "ARVELA.NS",
    "korvanth_ns": "KORVANTH.NS",
    "meldrix_ns": "MELDRIX.NS",
    "ostraven_ns": "OSTRAVEN.NS",
    "pelluca_ns": "PELLUCA.NS",
    "tiranbo_eq_ns": "TIRANBO-EQ.NS",
}

KEY_COLUMNS = ("request_id", "date")


class NoVendorRows(RuntimeError):
    """Raised when no symbol of a vendor frame yields a single bar."""


def symbol_for_column(column: str) -> str:
    """Vendor symbol of a struct column; columns outside the table follow its naming rule.

    The rule: an ``_ns`` suffix is the ``.NS`` exchange suffix, other
    underscores are hyphens, and a name without an exchange suffix is an
    index, written with a caret.
    """
    if column in VENDOR_SYMBOLS:
        return VENDOR_SYMBOLS[column]
    if column.endswith("_ns"):
        return column[: -len("_ns")].replace("_", "-").upper() + ".NS"
    return "^" + column.replace("_", "-").upper()


def bars_from_wide(wide: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (request_id, ticker, date) from the wide frame.

    Every struct column is a symbol (or just ``columns`` when given).  The
    unpivot is a single ``inline`` over an array of (ticker, bar) structs, so
    it stays inside one projection with no shuffle; rows whose struct is
    NULL or whose close is NULL or NaN are dropped.
    """
    symbol_cols = columns or [c for c in wide.columns if c not in KEY_COLUMNS]
    pairs = F.array(
        *[
            F.struct(F.lit(symbol_for_column(c)).alias("ticker"), F.col(f"`{c}`").alias("bar"))
            for c in symbol_cols
        ]
    )
    long = wide.select(
        "request_id", F.to_date("date").alias("date"), F.inline(pairs)
    ).where(F.col("bar").isNotNull() & F.col("bar.close").isNotNull() & ~F.isnan("bar.close"))
    return long.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        "date",
        "ticker",
        nan_to_null("bar.open").alias("open"),
        nan_to_null("bar.high").alias("high"),
        nan_to_null("bar.low").alias("low"),
        F.col("bar.close").alias("close"),
        whole_number("bar.volume").alias("volume"),
    )


def require_rows(bars: DataFrame) -> DataFrame:
    """Fail clearly when the reshaped frame holds no bar at all."""
    if bars.isEmpty():
        raise NoVendorRows("the vendor frame yielded no bar for any symbol")
    return bars


# Vendor field names and the bar column each becomes.
VENDOR_FIELDS = {
    "Date": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Ticker": "ticker",
}


def normalize_bars(frame: DataFrame) -> DataFrame:
    """Bars schema from a vendor-named long frame: renamed fields, the session as a date.

    Keeps the seven bar columns; NaN prices become NULL and volume a whole
    number.  Rows without a close are kept, for :func:`barflow.operators.cleaning.has_close`
    to drop where a job wants them dropped.
    """
    renamed = frame.withColumnsRenamed({k: v for k, v in VENDOR_FIELDS.items() if k in frame.columns})
    return renamed.select(
        F.to_date("date").alias("date"),
        "ticker",
        nan_to_null("open").alias("open"),
        nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"),
        nan_to_null("close").alias("close"),
        whole_number("volume").alias("volume"),
    )


def _headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files under ``path`` by their header line; files have few different headers, and Spark lists the files anyway."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    # Lines are read in order, so the first of a file's first part is its header.
    first = lines.where("start = 0").groupBy("file").agg(F.first("value").alias("header"))
    return {r["header"]: r["files"] for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def import_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bars from all vendor CSV files under ``path``, one row per line with a close; repeated lines stay.

    Each file's fields are found by the names in its own header, so their order
    and any further fields do not matter.  ``date`` is the calendar date as
    written.  Fails when a file lacks a field, and when no line has a close.
    """
    bars = None
    for header, files in _headers(spark, path).items():
        names = [name.strip().strip('"') for name in header.lstrip("\ufeff").split(",")]
        if missing := sorted(set(VENDOR_FIELDS) - set(names)):
            raise NoVendorRows(f"{files[0]} has no field {', '.join(missing)}")
        kinds = {"Date": T.StringType(), "Ticker": T.StringType()}
        fields = [T.StructField(name, kinds.get(name, T.DoubleType() if name in VENDOR_FIELDS else T.StringType())) for name in names]
        frame = spark.read.schema(T.StructType(fields)).csv(files, header=True, mode="FAILFAST").select(*VENDOR_FIELDS)
        own = normalize_bars(frame.withColumn("Date", F.substring("Date", 1, 10))).where(F.col("close").isNotNull())
        bars = own if bars is None else bars.unionByName(own)
    if bars is None:
        raise NoVendorRows(f"no vendor file under {path}")
    return require_rows(bars)
