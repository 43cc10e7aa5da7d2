"""Near-duplicate vectors by NN-descent: a graph of nearest neighbours, refined through neighbours of neighbours.

Random hyperplanes give every vector its first neighbours.  From then on each
round lets all neighbours of a vector meet and keeps the nearest.  An audit on a
few vectors compares the graph with all vectors and asks for another round until
enough links are found; new hyperplanes are drawn only where rounds add no more.  Links above the threshold connect groups; as full neighbour
lists may hide further links, every list is then enlarged to its whole group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, Window, functions as F

from barflow.llm.components import connected
from barflow.llm.texts import restartable

BUCKET = 512  # vectors that one comparison holds at most
BLOCK = 2048
DRAWN = 16_384  # vectors that one draw of the audit holds at most


def _matrix(column) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _valid(rows: DataFrame, vector: str, size: int) -> DataFrame:
    """Vectors of length 1 in double precision, without those that cannot be compared."""
    values = F.col(vector).cast("array<double>")
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.where(F.col(vector).isNotNull()).where((F.size(vector) == size) & finite).withColumn("length", length)
    return good.where("length > 0 and length < double('inf')").select("id", F.transform(values, lambda x: x / F.col("length")).alias("unit"))


def _first_neighbours(units: DataFrame, number: int, keep: int, threshold: float, tables: range) -> DataFrame:
    """Nearest vectors among those on the same side of some random hyperplanes, for several sets of planes.

    A crowded side is dealt at random into parts of bounded size.  A vector
    also names the first one of its part beyond the threshold, so that a tight
    cluster does not fill its lists with itself and lose the rest.
    """
    bits = max(1, int(np.ceil(np.log2(max(2, number / (BUCKET / 2))))))

    @F.arrow_udf("array<bigint>")
    def sides(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        codes = []
        for table in tables:
            planes = np.random.default_rng(table).normal(size=(x.shape[1], bits))
            codes.append(((x @ planes > 0) << np.arange(bits)).sum(1) + (table << 40))
        flat = np.stack(codes, 1).ravel() if codes else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(tables), dtype=np.int32), pa.array(flat.astype(np.int64)))

    placed = restartable(units.select("id", "unit", F.explode(sides("unit")).alias("side")))
    crowds = placed.groupBy("side").agg(F.ceil(F.count("*") / BUCKET).alias("parts"))
    part = F.pmod(F.xxhash64("id", "side"), F.col("parts"))

    def nearest(table: pa.Table) -> pa.Table:
        x, ids = _matrix(table["unit"]), table["id"].to_numpy()
        near = x @ x.T
        np.fill_diagonal(near, -2)
        k = min(keep, len(ids) - 1)
        best = np.argpartition(-near, k - 1, 1)[:, :k] if k > 0 else np.zeros((len(ids), 0), int)
        first = (near >= threshold).argmax(1)
        row = np.concatenate([np.repeat(np.arange(len(ids)), k), np.arange(len(ids))])
        other = np.concatenate([best.ravel(), first])
        some = near[row, other] > 0
        return pa.table({"id": ids[row[some]], "other": ids[other[some]], "near": near[row[some], other[some]]})

    return placed.join(crowds, "side").groupBy("side", part.alias("part")).applyInArrow(nearest, "id bigint, other bigint, near double")


def _nearest(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest neighbours of each vector."""
    order = Window.partitionBy("id").orderBy(F.desc("near"), "other")
    return edges.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place")


def _neighbours_meet(graph: DataFrame, units: DataFrame, keep: int) -> DataFrame:
    """New pairs from letting every vector's neighbours, in both directions, meet each other."""
    both = graph.select("id", "other").unionByName(
        _nearest(graph.select(F.col("other").alias("id"), F.col("id").alias("other"), "near"), keep).select("id", "other")).distinct()
    meeting = both.join(units.withColumnRenamed("id", "other"), "other").repartition("id").sortWithinPartitions("id")

    def compare(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            host = table["id"].to_numpy()
            cut = int(np.searchsorted(host, host[-1])) if len(host) else 0
            yield from pairs(table.slice(0, cut))
            held = table.slice(cut)
        if held is not None:
            yield from pairs(held)

    def pairs(table: pa.Table):
        if not len(table):
            return
        x, ids = _matrix(table["unit"]), table["other"].to_numpy()
        heads = np.flatnonzero(np.diff(table["id"].to_numpy(), prepend=table["id"][0].as_py() - 1))
        found = []
        for a, b in zip(heads, np.append(heads[1:], len(ids))):
            near = x[a:b] @ x[a:b].T
            np.fill_diagonal(near, -2)
            for best in np.argsort(-near, 1)[:, :keep].T if b - a > 1 else []:
                found.append(np.stack([ids[a:b], ids[a:b][best]])), scores.append(near[np.arange(b - a), best])
        if found:
            one, two = np.concatenate(found, 1)
            yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(np.concatenate(scores))], ["id", "other", "near"])
            scores.clear()

    scores: list[np.ndarray] = []
    return meeting.select("id", "other", "unit").mapInArrow(compare, "id bigint, other bigint, near double").where("id != other and near > 0")


def refined(graph: DataFrame, units: DataFrame, keep: int, threshold: float) -> DataFrame:
    """The graph after one more round: its links, each vector's nearest neighbours, and the pairs found where these meet."""
    lists = restartable(_nearest(graph, keep))
    return restartable(graph.where(F.col("near") >= threshold).unionByName(lists).unionByName(_neighbours_meet(lists, units, keep)).distinct())


def true_links(units: DataFrame, number: int, threshold: float, keep: int, sample: int) -> DataFrame:
    """Rows (id, links): vectors drawn at random and their links among all vectors, at most ``keep`` each.

    Draws of ``sample`` vectors and more go on until they have that many links
    together, or until every vector was drawn; those without a link are left out.
    """
    place, places = F.pmod(F.xxhash64(F.lit("audit"), "id"), F.lit(1_000_003)), 1_000_003
    found, seen, start, size = [], 0, 0, sample
    while seen < sample and start < places:
        stop = start + int(places * min(1.0, size / max(1, number))) + 1
        asked = units.where((place >= start) & (place < stop)).toPandas()
        start, size = stop, min(4 * size, DRAWN)
        if not len(asked):
            continue
        shared = SparkContext.getOrCreate().broadcast((asked["id"].to_numpy(), np.stack(asked["unit"])))

        def count(batches, shared=shared):
            ids, x = shared.value
            links = np.zeros(len(ids), np.int64)
            for batch in batches:
                own, units = batch.column(0).to_numpy(), _matrix(batch.column(1))
                for k in range(0, len(own), 256):
                    near = units[k : k + 256] @ x.T >= threshold
                    row, column = np.nonzero(near)
                    links += np.bincount(column[own[k + row] != ids[column]], minlength=len(ids))
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some])], ["id", "links"])

        linked = units.mapInArrow(count, "id bigint, links bigint").groupBy("id").agg(F.least(F.sum("links"), F.lit(keep)).alias("links")).collect()
        found += [(row["id"], row["links"]) for row in linked]
        seen += sum(row["links"] for row in linked)
        shared.unpersist()
    return units.sparkSession.createDataFrame(found, "id bigint, links bigint")


def recall(graph: DataFrame, true: DataFrame, threshold: float) -> float:
    """Share of the ``true`` links that the graph holds; 1 if there are none."""
    held = graph.where(F.col("near") >= threshold).join(F.broadcast(true.select("id")), "id").groupBy("id").agg(F.countDistinct("other").alias("held"))
    row = true.join(held, "id", "left").agg(F.sum(F.least("links", F.coalesce("held", F.lit(0)))), F.sum("links")).first()
    return row[0] / row[1] if row[1] else 1.0


def _links_within(groups: DataFrame, threshold: float) -> DataFrame:
    """Rows (id, links): each vector's links among its whole group, counted block by block."""
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    placed = groups.join(parts, "component").withColumn("part", part)
    pairs = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("part", "with"), F.greatest("part", "with")

    def count(table: pa.Table) -> pa.Table:
        x, ids, own = _matrix(table["unit"]), table["id"].to_numpy(), table["part"].to_numpy()
        near = x @ x.T >= threshold
        np.fill_diagonal(near, False)
        if own.min() != own.max():
            near &= own[:, None] != own
        return pa.table({"id": ids, "links": near.sum(1)})

    return (pairs.select("component", low.alias("low"), high.alias("high"), "part", "id", "unit").groupBy("component", "low", "high")
            .applyInArrow(count, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links")))


def linked_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95, keep: int = 10,
                   tables: int = 4, least_recall: float = 0.99, rounds: int = 30, audit: int = 300) -> DataFrame:
    """Rows (key, n_links, component_id, kept): groups of vectors with a cosine of at least ``threshold``.

    A vector that is null, zero, of another length than most, or holds null or
    non-finite values has no links and stays alone.  ``n_links`` counts direct
    links, ``component_id`` is the smallest key of the group, and ``kept`` marks
    the row that bears it.

    The search goes on until the graph holds ``least_recall`` of about ``audit``
    links that a comparison with all vectors finds, and fails if ``rounds`` do
    not suffice.
    """
    rows = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    size = rows.where("vector is not null").agg(F.mode(F.size("vector"))).first()[0] or 0
    units = restartable(_valid(rows, "vector", size))
    number = units.count()
    true = true_links(units, number, threshold, keep, audit)
    graph = restartable(_first_neighbours(units, number, keep, threshold, range(tables)))
    held = 0.0
    for turn in range(1, rounds + 1):
        graph = refined(graph, units, keep, threshold)
        before, held = held, recall(graph, true, threshold)
        if held >= least_recall:
            break
        if held <= before:
            graph = graph.unionByName(_first_neighbours(units, number, keep, threshold, range(turn * tables, (turn + 1) * tables)))
    else:
        raise RuntimeError(f"after {rounds} rounds the graph holds {held:.3f} of the links, fewer than {least_recall}")
    groups = restartable(connected(graph.where(F.col("near") >= threshold), "id", "other").withColumnRenamed("node", "id"))
    links = _links_within(groups.join(units, "id"), threshold)
    component = F.coalesce("component", "id")
    return (rows.select("id").join(groups, "id", "left").join(links, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
