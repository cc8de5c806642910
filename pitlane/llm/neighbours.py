"""Approximate nearest neighbours by cosine, with multi-probe p-stable hashing.

Vectors of length one are hashed by the cells their random projections fall
into. A query looks into its own bucket of every table and into those next to
it, in the order in which they are likely to hold a near vector. Everything
found there is ranked by its exact cosine. The few queries that find too few
vectors this way are compared with all of them, block by block.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.context import checkpoint

TABLES = 8
PROJECTIONS = 6
CELL = 1.5
#: Of the 729 buckets around a vector's own; half as many find less than nine tenths of the nearest vectors.
PROBES = 128
CHUNK_VECTORS = 20_000
NEIGHBOURS = 5
QUERY_EVERY = 50

_MOVES = np.array(list(itertools.product((-1, 0, 1), repeat=PROJECTIONS)))
_CELL_BASE = 1 << 10


def _projections(x: np.ndarray, table: int) -> np.ndarray:
    """Where vectors lie in a table's cells, in cells."""
    rng = np.random.default_rng((table, x.shape[1]))
    return (x @ rng.standard_normal((x.shape[1], PROJECTIONS)) + rng.random(PROJECTIONS) * CELL) / CELL


def _bucket(cells: np.ndarray) -> np.ndarray:
    return ((cells.astype(np.int64) + _CELL_BASE // 2) * _CELL_BASE ** np.arange(PROJECTIONS, dtype=np.int64)).sum(-1)


def probes(x: np.ndarray, table: int, count: int = PROBES) -> np.ndarray:
    """Buckets to look into for each row of ``x``, likeliest first.

    The nearer a projection is to a cell's border, the likelier is a near
    vector on its other side; a bucket's cost is the sum of squared distances.
    """
    at = _projections(x, table)
    low = at - np.floor(at)
    cost = low**2 @ (_MOVES == -1).T + (1 - low) ** 2 @ (_MOVES == 1).T
    return _bucket(np.floor(at)[:, None, :] + _MOVES[np.argsort(cost, axis=1, kind="stable")[:, :count]])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def _hashed(vectors: DataFrame, query: bool) -> DataFrame:
    """A row for every table (and probe) with its bucket and the vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                x = _matrix(part.column(1))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for table in range(TABLES):
                    buckets = probes(x, table) if query else _bucket(np.floor(_projections(x, table)))[:, None]
                    rows = np.repeat(np.arange(len(x)), buckets.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), table, np.int32)), pa.array(buckets.ravel()), part.column(0).take(pa.array(rows))],
                        ["table", "bucket", "id"])

    return vectors.mapInArrow(place, "table int, bucket long, id long")


def usable(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of the rows that have a direction: no null, infinite or only zero components."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    return vectors.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector")).filter(fine & F.col("id").isNotNull())


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest found for each query: query_id, rank, vec_id and score (cosine).

    Both tables have vec_id and embedding, all of one length. A query is never
    its own neighbour; ties go to the smaller vec_id. Of equal vectors only
    the smallest ids can be among the nearest, so the others are not indexed,
    and equal queries are searched once. Buckets over ``CHUNK_VECTORS`` are
    cut into chunks that are searched side by side.
    """
    same = Window.partitionBy("vector").orderBy("id")
    index = checkpoint(usable(vectors).distinct().withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= count + 1),
                       "vectors")
    asked = usable(queries).distinct()
    asked = checkpoint(asked.join(asked.groupBy("vector").agg(F.min("id").alias("first")), "vector"), "queries")
    searched = asked.filter("id = first").select("id", "vector")

    entries = _hashed(index.select("id", "vector"), False)
    sizes = entries.groupBy("table", "bucket").agg(F.ceil(F.count("*") / CHUNK_VECTORS).cast("int").alias("chunks"))
    sizes = checkpoint(sizes, "buckets")
    best = checkpoint(_search(entries, _hashed(searched, True), sizes, index, searched, count), "found")

    short = searched.join(best.groupBy("first").count().filter(F.col("count") > count), F.col("id") == F.col("first"), "left_anti")
    short = checkpoint(short, "short-queries")
    if not short.isEmpty():
        whole = [F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket")]
        blocks = index.select(*whole).groupBy("table", "bucket").agg(F.ceil(F.count("*") / CHUNK_VECTORS).cast("int").alias("chunks"))
        more = _search(index.select(*whole, "id"), short.select(*whole, "id"), blocks, index, short, count)
        best = best.join(short.select(F.col("id").alias("first")), "first", "left_anti").unionByName(more)
    ranked = asked.select(F.col("id").alias("query_id"), "first").join(best, "first").filter("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _search(entries: DataFrame, looks: DataFrame, sizes: DataFrame, index: DataFrame, searched: DataFrame, count: int) -> DataFrame:
    """The best ``count`` + 1 vectors of the buckets that each query looks into: first (the query), vec_id, score and place."""
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    held = entries.join(sizes, ["table", "bucket"]).withColumn("chunk", chunk).join(index.select("id", "vector"), "id")
    looked = looks.join(sizes, ["table", "bucket"]).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).join(searched, "id")
    columns = ["table", "bucket", "chunk", "query", "id", "vector"]
    rows = held.withColumn("query", F.lit(0)).select(columns).unionByName(looked.withColumn("query", F.lit(1)).select(columns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted rows: the vectors of a chunk come before the queries that look into it."""
        key, ids, held = None, [], []
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(4)], 1)
            starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
            x, vec_ids = _matrix(batch.column(5)), batch.column(4).to_numpy()
            for a, b in zip(starts, starts[1:]):
                if a == b:
                    continue
                if key != (key := tuple(keys[a][:3])):
                    ids, held = [], []
                if not keys[a][3]:
                    ids.append(vec_ids[a:b])
                    held.append(x[a:b])
                elif ids:
                    ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                    yield from _best(vec_ids[a:b], x[a:b], ids[0], held[0], count + 1)

    dealt = rows.repartition("table", "bucket", "chunk").sortWithinPartitions("table", "bucket", "chunk", "query")
    found = dealt.mapInArrow(search, "first long, vec_id long, score double").distinct()
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("first").orderBy(F.desc("score"), "vec_id")))
    return best.filter(F.col("place") <= count + 1)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    """The nearest of a chunk for each query, ties by id; cosines add up in one order, so they are equal everywhere."""
    order = np.argsort(ids)
    ids, vectors = ids[order], vectors[order]
    lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    for i in range(0, len(queries), 256):
        part = queries[i:i + 256]
        near = part @ vectors.T / lengths
        kept = min(len(ids), 2 * count)
        cut = np.partition(near, len(ids) - kept, axis=1)[:, len(ids) - kept] - 1e-9 if kept < len(ids) else np.full(len(part), -np.inf)
        q, v = np.nonzero(near >= cut[:, None])
        score = np.einsum("ij,ij->i", part[q], vectors[v]) / (np.sqrt(np.einsum("ij,ij->i", part[q], part[q])) * lengths[v])
        order = np.lexsort((v, -score, q))
        place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
        order = order[place < count]
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[i + q[order]]), pa.array(ids[v[order]]), pa.array(score[order])],
                                         ["first", "vec_id", "score"])


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
