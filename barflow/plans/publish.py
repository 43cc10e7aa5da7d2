"""Publishing tables under a root folder so that readers only ever see whole versions.

A table version is written into a fresh attempt folder,
``<root>/<name>/version=<v>/attempt=<id>``.  Only after that write has
committed is a one-row entry appended to the catalog table
``<root>/catalog``.  Readers resolve a name through the catalog, so an
attempt that stopped part way is never visible, and nothing that an
earlier run wrote is ever deleted or renamed: a rerun simply finds the
entry and skips the write.  Row counts come from an ``Observation`` on the
write itself, so publishing reads the data once.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("part", T.IntegerType()),
    ]
)


def _catalog_path(root: str) -> str:
    return f"{root.rstrip('/')}/catalog"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    """All published versions under ``root`` (empty when nothing was published yet)."""
    path = _catalog_path(root)
    if path_exists(spark, path):
        try:
            return spark.read.schema(CATALOG_SCHEMA).json(path)
        except AnalysisException:
            pass
    return spark.createDataFrame([], CATALOG_SCHEMA)


def entry(spark: SparkSession, root: str, name: str, version: str | None = None):
    """The catalog row of ``name`` (at ``version``, else its latest), or None."""
    rows = catalog(spark, root).where(F.col("name") == name)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    # Two attempts of one version can both finish; the first published wins.
    order = [F.col("published_at").asc()] if version is not None else [F.col("published_at").desc()]
    return rows.orderBy(*order).first()


def write_attempt(
    df: DataFrame, root: str, name: str, version: str, fmt: str = "parquet", validate=None, **options
) -> tuple[str, int]:
    """Write ``df`` into a fresh attempt folder of ``name`` at ``version``; return (path, rows).

    Nothing is registered, so the attempt stays invisible until
    :func:`register` names it.  ``validate``, when given, is called with the
    written copy; raising there leaves the attempt unregistered.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{name}/version={version}/attempt={uuid.uuid4().hex}"
    observed = Observation(f"publish_{name}_{uuid.uuid4().hex[:8]}")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt).options(
        **options
    ).save(path)
    rows = int(observed.get["rows"])
    if validate is not None:
        validate(spark.read.format(fmt).options(**options).load(path))
    return path, rows


def publish(
    df: DataFrame, root: str, name: str, version: str, fmt: str = "parquet", validate=None, **options
) -> int:
    """Write ``df`` as a new attempt of ``name`` at ``version`` and register it; return its row count."""
    path, rows = write_attempt(df, root, name, version, fmt, validate, **options)
    register(df.sparkSession, root, [(name, version, path, rows, None)])
    return rows


def register(spark: SparkSession, root: str, entries) -> None:
    """Append catalog entries ``(name, version, path, row_count, part)`` in one small write."""
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [(n, v, p, c, now, part) for n, v, p, c, part in entries]
    spark.createDataFrame(rows, CATALOG_SCHEMA).coalesce(1).write.mode("append").json(_catalog_path(root))


def publish_once(df: DataFrame, root: str, name: str, version: str, fmt: str = "parquet", **options) -> int:
    """Publish unless ``name`` already has a complete entry at ``version``; return the row count."""
    found = entry(df.sparkSession, root, name, version)
    if found is not None:
        return int(found["row_count"])
    return publish(df, root, name, version, fmt, **options)


def read_published(
    spark: SparkSession, root: str, name: str, version: str | None = None, fmt: str = "parquet", schema=None
) -> DataFrame:
    """Read the published version of ``name`` (the latest when ``version`` is None)."""
    found = entry(spark, root, name, version)
    if found is None:
        raise LookupError(f"no published version of {name!r} under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(found["path"])
