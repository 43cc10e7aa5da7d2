"""Stored tables that hold the rows of many dates: writing a date again replaces its rows and leaves all others.

Each date is one bucket of :mod:`barflow.plans.buckets`, so a run that stops
part way changes nothing that readers see.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.plans import buckets

DATE = "as_of"


def _part(date: _dt.date) -> int:
    return date.year * 10_000 + date.month * 100 + date.day


def replace_dates(rows: DataFrame, root: str, name: str, dates: Iterable[_dt.date]) -> None:
    """Store ``rows`` as all rows of ``dates`` in table ``name``; their column ``as_of`` holds one of these dates."""
    spark = rows.sparkSession
    touched = sorted({_part(date) for date in dates})
    if not touched:
        return
    version = max(buckets.committed_versions(spark, root, name), default=0) + 1
    keyed = rows.withColumn(buckets.BUCKET, F.date_format(DATE, "yyyyMMdd").cast("int"))
    buckets.commit(spark, root, [name], version, buckets.write_buckets(keyed, root, name, version, touched))


def read_dates(spark: SparkSession, root: str, name: str, schema, dates: Iterable[_dt.date] | None = None) -> DataFrame:
    """The stored rows of ``dates``, or of every date."""
    return buckets.read_current(spark, root, name, schema, parts=None if dates is None else [_part(date) for date in dates])


def store_new(rows: DataFrame, root: str, name: str, key: list[str]) -> DataFrame:
    """Store the ``rows`` whose key is not in table ``name`` yet, and return the whole table.

    Stored rows stay as they are, so running a job again stores nothing twice.
    """
    spark = rows.sparkSession
    before = read_dates(spark, root, name, rows.schema)
    new = rows.join(before, key, "left_anti").persist()
    try:
        dates = [r[DATE] for r in new.select(DATE).distinct().collect()]
        replace_dates(new.unionByName(before.where(F.col(DATE).isin(dates))) if dates else new, root, name, dates)
    finally:
        new.unpersist()
    return read_dates(spark, root, name, rows.schema)
