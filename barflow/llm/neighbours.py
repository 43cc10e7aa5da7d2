"""Functions of a text and the text after it in the order of a key, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F


def with_following(docs: DataFrame, key: str, text: str, compare: Callable[[list[str]], list[dict]], result: str) -> DataFrame:
    """``compare`` of every text and the next one in descending key order; the first text follows the last.

    ``compare`` takes a run of n + 1 texts and returns n results with the
    fields of ``result``.  Numeric keys are cut into as many ranges as the
    session has shuffle partitions.  Each range also gets the first text of the
    next one, and is read in order, a batch at a time, so texts are shuffled
    once and nothing else is stored.  Null texts count as empty, and null keys
    come last.  Equal keys are ordered by the hash of their text.
    """
    kind = docs.schema[key].dataType.simpleString()
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.array(docs.select(F.col(key).cast("double").alias("key")).approxQuantile("key", [k / ranges for k in range(1, ranges)], 0.1 / ranges))

    @F.arrow_udf("int")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), "right"), pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, held = None, []
        for batch in batches:
            schema = schema or pa.schema([("key", batch.column(0).type), *_types(result)])
            rows = list(zip(*(column.to_pylist() for column in batch.columns)))
            for at in range(0, len(rows), 500):
                part = held + rows[at : at + 500]
                found = compare([x for _, x, _ in part])
                # A borrowed text ends its range: it only follows.
                yield pa.RecordBatch.from_pylist([{"key": k, **f} for (k, _, borrowed), f in zip(part, found) if not borrowed], schema)
                held = part[-1:]

    number = F.col("key").cast("double")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("range", F.when(number.isNull(), 0).otherwise(place(F.coalesce(number, F.lit(0.0)))))
    # One row a range, so the broadcast is bounded.
    heads = rows.groupBy("range").agg(F.max("key").alias("head"))
    first = (rows.join(F.broadcast(heads.withColumnRenamed("range", "of")), (F.col("range") == F.col("of")) & F.col("key").eqNullSafe(F.col("head")))
             .groupBy("range").agg(F.min_by("text", F.xxhash64("text")).alias("text")))
    order = Window.orderBy(F.desc("range"))
    lowest = F.min("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    borrowed = first.select(F.lit(None).cast(kind).alias("key"), "text", F.coalesce(F.lag("range").over(order), lowest).alias("range"), F.lit(True).alias("borrowed"))
    return (rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed).repartitionById(ranges, F.col("range"))
            .sortWithinPartitions("range", "borrowed", F.desc("key"), F.xxhash64("text")).select("key", "text", "borrowed")
            .mapInArrow(run, f"key {kind}, {result}").withColumnRenamed("key", key))


def _types(result: str) -> list[tuple[str, pa.DataType]]:
    kinds = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}
    return [(name, kinds[kind]) for name, kind in (part.split(" ") for part in result.split(","))]
