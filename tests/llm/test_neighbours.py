"""Nearest neighbours against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pitlane.llm import neighbours


def exact(rows: dict, query: int, count: int = 5) -> list[int]:
    q = np.asarray(rows[query], float)
    score = {i: float(np.dot(q, v) / np.linalg.norm(q) / np.linalg.norm(v)) for i, v in rows.items() if i != query}
    return sorted(score, key=lambda i: (-round(score[i], 12), i))[:count]


def test_recall_on_the_tables(spark, sf001):
    rows = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    got: dict = {}
    for r in neighbours.embedding_neighbours(spark, sf001).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == {i for i in rows if i % 50 == 0} and all(len(v) == 5 for v in got.values())
    assert np.mean([len({*exact(rows, q)} & {*v}) / 5 for q, v in got.items()]) >= 0.9


def test_recall_on_larger_tables_and_for_every_row(spark, sf001, sf01):
    small, large = (spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding") for folder in (sf001, sf01))
    for vectors, found in ((small, neighbours.nearest(small, small)), (large, neighbours.embedding_neighbours(spark, sf01))):
        rows = {r["vec_id"]: r["embedding"] for r in vectors.collect()}
        got: dict = {}
        for r in found.collect():
            got.setdefault(r["query_id"], set()).add(r["vec_id"])
        assert np.mean([len({*exact(rows, q)} & v) / 5 for q, v in got.items()]) >= 0.9


def test_equal_vectors_odd_rows_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK_VECTORS", 3)
    rng = np.random.default_rng(2)
    rows = {i: [1.0, 2.0, 0.5] if i % 3 else rng.standard_normal(3).tolist() for i in range(1, 90)}
    odd = [(100, None), (101, [0.0, 0.0, 0.0]), (102, [1.0, None, 0.0]), (103, [float("nan"), 1.0, 1.0]), (None, [1.0, 0.0, 0.0]), (1, rows[1])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>").withColumn("id", F.lit("clash"))
    got: dict = {}
    for r in neighbours.nearest(table, table.filter("vec_id < 9 OR vec_id > 99")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(1, 9))
    for q in (1, 2, 4, 5, 7, 8):
        assert got[q] == exact(rows, q) == [i for i in (1, 2, 4, 5, 7, 8) if i != q]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_small_tables_give_all_candidates(spark):
    rng = np.random.default_rng(4)
    for n in (1, 2, 4, 6, 20):
        rows = {i: rng.standard_normal(8).tolist() for i in range(n)}
        table = spark.createDataFrame([*rows.items()], "vec_id long, embedding array<double>")
        got: dict = {}
        for r in neighbours.nearest(table, table).orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert {q: len(v) for q, v in got.items()} == {q: min(5, n - 1) for q in rows if n > 1}
        if n <= 6:
            assert all(v == exact(rows, q) for q, v in got.items())
