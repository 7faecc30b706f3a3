"""Recall of the neighbour search against all distances."""

from __future__ import annotations

import numpy as np

from cytocohort.llm import neighbours


def test_recall_against_brute_force(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    got: dict[int, list] = {}
    for r in neighbours.embedding_neighbours(spark, root).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    ids, points = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], dtype=np.float64)
    assert sorted(got) == sorted(i for i in ids.tolist() if i % 100 == 0)
    right = 0
    for query, found in got.items():
        distance = np.sqrt(((points - points[ids == query][0]) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        true = np.lexsort((ids, distance))[:10]
        right += len(set(ids[true].tolist()) & {i for i, _ in found})
        assert found == sorted(found, key=lambda x: (x[1], x[0])) and len(found) == 10
        assert all(abs(distance[ids == i][0] - s) < 1e-12 for i, s in found)
    assert right >= 0.9 * 10 * len(got), right / 10 / len(got)


def test_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=3)], 1) for i in range(1, 9)]
    rows += [(0, rows[0][1], 1), (100, None, 1), (200, [0.0] * 3, 1), (300, [1.0, None, 2.0], 1), (400, [float("nan"), 1.0, 1.0], 1), (500, [float("inf"), 1.0, 1.0], 1), (600, [1.0], 1)]
    rows += [(i, [1.0, 1.0, 1.0], 1) for i in range(1000, 1050)] + [rows[2]] * 2
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = neighbours.nearest(df, df.where("vec_id in (0, 1, 1049, 100, 200, 600)"), k=5).collect()
    by = {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in {r["query_id"] for r in got}}
    assert sorted(by) == [0, 1, 1049] and by[0][0] == 1 and by[1][0] == 0 and by[1049] == [1000, 1001, 1002, 1003, 1004]
    assert neighbours.nearest(df.limit(0), df.limit(0)).collect() == []
