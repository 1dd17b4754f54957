"""Exact nearest neighbours by inner product, with Voronoi groups and bounds.

``PIVOTS`` vectors divide the queries into groups by nearest pivot. With p a
group's pivot and r its radius, a query q of the group and any vector x satisfy
|q.x - p.x| <= r |x|. The (k + 1)-th largest lower bound p.x - r |x| over all
data is a score that every query of the group reaches k times; only vectors
whose upper bound p.x + r |x| reaches it are sent to the group. Groups are then
solved locally, in blocks of queries and data, and the blocks' best are merged.

The result is exact for any pivots; they only decide how much is sent. Vectors
are rounded down to integers after multiplying by ``SCALE``; those that are
null, or hold a null or non-finite number, take no part, and shorter ones are
filled with zeros. Ties go to the smaller id. An empty table has no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchboard.llm.components import kept
from searchboard.llm.text_blocks import mixed

SCALE = 256
PIVOTS = 16
QUERIES_PER_BLOCK = 2_000
DATA_PER_CHUNK = 200_000
BLOCK_ROWS = 4_000


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) with integer components, all of one length."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    whole = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(whole, F.lit(False)))
    length = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = F.concat(F.transform(wide, lambda x: F.floor(x * SCALE)), F.array_repeat(F.lit(0).cast("long"), length - F.size("embedding")))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), filled.alias("vector"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for a in range(0, batch.num_rows, BLOCK_ROWS):
            some = batch.slice(a, BLOCK_ROWS)
            yield some.column(0).to_numpy(), some.column(1).flatten().to_numpy().reshape(some.num_rows, -1)


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    apart = np.linalg.norm(vectors[:, None, :] - pivots[None], axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


PACKED = "group int, block int, ids binary, vectors binary"


def _packed(rows: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = list(zip(*((g, b, i.astype("<i8").tobytes(), v.astype("<i8").tobytes()) for g, b, i, v in rows))) or [[]] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["group", "block", "ids", "vectors"])


def _opened(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(packed.column("ids").to_pylist()), "<i8")
    return ids, np.frombuffer(b"".join(packed.column("vectors").to_pylist()), "<i8").reshape(len(ids), -1) if len(ids) else np.zeros((0, 0), np.int64)


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id; ``ids`` ascend."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        places = np.concatenate((above, np.flatnonzero(scores == least)[: k - len(above)]))
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products; doubles are used while they hold every sum exactly."""
    most = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    return (left.astype(float) @ right.T.astype(float)).astype(np.int64) if most < 1 << 53 else left @ right.T


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query with all rows but its own."""
    result = "query_id long, vec_id long, score long"
    data = kept(vectors)
    queries = data.where(is_query)
    rows = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    if not rows:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = np.array([r["vector"] for r in rows], float)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _parts(batches):
            group, apart = _nearest(x, pivots)
            yield pa.record_batch([pa.array(group), pa.array(apart)], ["group", "apart"])

    groups = queries.mapInArrow(grouped, "group long, apart double").groupBy("group").agg(F.max("apart").alias("radius"), F.count("*").alias("n")).collect()
    radius = {r["group"]: r["radius"] * (1 + 1e-9) + 1e-6 for r in groups}
    blocks = {r["group"]: r["n"] // QUERIES_PER_BLOCK + 1 for r in groups}

    def lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _parts(batches):
            size = np.linalg.norm(x, axis=1)
            for g, r in radius.items():
                best = np.sort(x @ pivots[g] - r * size)[-k - 1 :]
                yield pa.record_batch([pa.array(np.full(len(best), g)), pa.array(best)], ["group", "bound"])

    highest = Window.partitionBy("group").orderBy(F.desc("bound"))
    reached = data.mapInArrow(lower_bounds, "group long, bound double").withColumn("place", F.row_number().over(highest)).where(F.col("place") == k + 1).collect()
    least = {r["group"]: r["bound"] - abs(r["bound"]) * 1e-9 - 1e-6 for r in reached}
    chunks = data.count() // DATA_PER_CHUNK + 1

    def sent_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _parts(batches):
            group, _ = _nearest(x, pivots)
            out = []
            for g in np.unique(group):
                block = mixed(ids.view(np.uint64)) % np.uint64(blocks[g])
                for b in range(blocks[g]):
                    here = (group == g) & (block == b)
                    out += [(int(g), b * chunks + c, ids[here], x[here]) for c in range(chunks) if here.any()]
            yield _packed(out)

    def sent_data(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _parts(batches):
            size = np.linalg.norm(x, axis=1)
            chunk = (mixed(ids.view(np.uint64)) >> np.uint64(20)) % np.uint64(chunks)
            for g, r in radius.items():
                may = x @ pivots[g] + r * size >= least.get(g, -np.inf)
                yield _packed([(g, b * chunks + c, ids[here], x[here]) for c in range(chunks) if (here := may & (chunk == c)).any() for b in range(blocks[g])])

    def solved(left: pa.Table, right: pa.Table) -> pa.Table:
        (query_ids, q), (ids, x) = _opened(left), _opened(right)
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(3)]
        if len(query_ids) and len(ids):
            order = np.argsort(ids)
            ids, x = ids[order], x[order]
            for a in range(0, len(query_ids), 100):
                for query, scores in zip(query_ids[a : a + 100], products(q[a : a + 100], x)):
                    other = ids != query
                    names, values = ids[other], scores[other]
                    best = best_of(names, values, k)
                    for to, what in zip(found, (np.full(len(best), query), names[best], values[best])):
                        to.append(what)
        return pa.table([np.concatenate(f) for f in found], ["query_id", "vec_id", "score"])

    left = queries.mapInArrow(sent_queries, PACKED).groupBy("group", "block")
    right = data.mapInArrow(sent_data, PACKED).groupBy("group", "block")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = left.cogroup(right).applyInArrow(solved, result).withColumn("rank", F.row_number().over(order))
    return merged.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
