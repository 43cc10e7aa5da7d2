"""Bars as CSV text for tools that read text, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.plans import publish
from barflow.sources.tables import BARS_SCHEMA

CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": ""}
NAME = "bars_csv"


def write_bars_csv(bars: DataFrame, target: str) -> int:
    """Write bars with a header line and no index column as a new version under ``target``.

    The previous export stays in place until the new one has committed; the
    catalog then points readers at the new one.  Returns the rows written.
    """
    import datetime as _dt

    version = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    columns = [f.name for f in BARS_SCHEMA.fields]
    return publish.publish(bars.select(*columns), target, NAME, version, fmt="csv", **CSV_OPTIONS)


def read_bars_csv(spark: SparkSession, target: str) -> DataFrame:
    """The latest export under ``target``, read with the declared bars schema."""
    found = publish.entry(spark, target, NAME)
    if found is None:
        raise LookupError(f"no CSV export under {target}")
    return spark.read.schema(BARS_SCHEMA).options(**CSV_OPTIONS).csv(found["path"])
