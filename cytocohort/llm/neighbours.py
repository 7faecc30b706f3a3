"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred and turned by a learned rotation; the signs are their code.  The rotation makes signs
lose as little as possible (iterative quantization).  Each code is cut into bytes, and each
byte position has an index of its own.  If two codes differ in at most r of their m * 8 bits, then some
byte differs in at most r // m bits, so probing all such bytes retrieves every code within r.  The
retrieved vectors are ranked by their true distance.

Rotation and radius are fitted on a bounded sample.  Every vector is indexed, in blocks of bounded size that
each meet the queries in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.llm.ranking import top_rows
from cytocohort.sources.stage import stage

#: Vectors that rotation and radius are fitted on: those with the smallest hashed id.
SAMPLE_VECTORS = 8_000
#: Share of true neighbours in the sample that the search radius takes in.
WITHIN_RADIUS = 0.98
INDEX_ROWS, QUERY_ROWS = 50_000, 20_000
_BITS = np.array([bin(x).count("1") for x in range(256)], dtype=np.uint8)


@dataclass
class BinaryCode:
    """A rotation to binary codes and the Hamming radius to search."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


def fit_code(sample: np.ndarray, k: int, rounds: int = 40) -> BinaryCode:
    """Fit a code with one bit for each dimension."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    turned = centred @ axes.T
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=axes.shape))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(turned @ rotation > 0, 1.0, -1.0).T @ turned)
        rotation = (u @ v).T
    code = BinaryCode(mean, axes.T @ rotation, 0)
    packed = code.encode(sample)
    apart = []
    for i in range(min(len(sample), 300)):
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        near = np.argsort(distance)[: min(k, len(sample) - 1)]
        apart.append(_BITS[packed[near] ^ packed[i]].sum(axis=1))
    found = np.concatenate(apart) if apart else np.zeros(1)
    code.radius = int(np.quantile(found, WITHIN_RADIUS)) if len(found) else 0
    return code


class MultiIndex:
    """One index of row numbers for each byte of the codes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(codes[self.order[:, m], m], np.arange(257)) for m in range(codes.shape[1])]
        self.flips = [np.array([sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(8), n)]) for most in range(9)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from `code` in at most `radius` bits."""
        hit = np.zeros(len(self.codes), dtype=bool)
        for m, byte in enumerate(code):
            for value in int(byte) ^ self.flips[min(radius // len(code), 8)]:
                hit[self.order[self.starts[m][value] : self.starts[m][value + 1], m]] = True
        rows = np.flatnonzero(hit)
        return rows[_BITS[self.codes[rows] ^ code].sum(axis=1) <= radius]


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    flat = pa.concat_arrays(column.chunks).flatten() if column.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    limit = F.lit(float("inf"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.coalesce(vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest vectors found for each query row, without the query's own id: query_id, rank, vec_id, score.

    score is the Euclidean distance; ties go to the smaller id.  Unusable vectors and those of another length than most of
    the sample take no part.  Repeated rows count once.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(usable(F.col("v")) & F.col("id").isNotNull()).distinct()
    rows = stage(clean(vectors), "vectors")
    sample = [r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).collect()]
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = np.bincount([len(v) for v in sample])
    width = int(sizes.argmax())
    code = spark.sparkContext.broadcast(fit_code(np.array([v for v in sample if len(v) == width], dtype=np.float64), k))
    rows, asked = rows.where(F.size("v") == width), stage(clean(queries).where(F.size("v") == width), "queries")
    # Of equal vectors, only the k + 1 smallest ids can be among the nearest k besides the query itself.
    indexed = stage(top_rows(rows, ["v"], [F.asc("id")], k + 1, "copy").drop("copy"), "distinct-vectors")
    blocks, query_blocks = -(-indexed.count() // INDEX_ROWS), max(1, -(-asked.count() // QUERY_ROWS))
    place = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = indexed.select("id", "v", place(blocks).alias("i"), every(query_blocks).alias("q"))
    right = asked.select("id", "v", place(query_blocks).alias("q"), every(blocks).alias("i"))

    def search(near: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if near.num_rows and asked.num_rows:
            ids, points = near.column("id").to_numpy(), _matrix(near.column("v"), near.num_rows)
            wanted, learned = _matrix(asked.column("v"), asked.num_rows), code.value
            index = MultiIndex(learned.encode(points))
            for query, point, bits in zip(asked.column("id").to_pylist(), wanted, learned.encode(wanted)):
                radius, at = learned.radius, np.empty(0, int)
                while True:
                    at = index.within(bits, radius)
                    at = at[ids[at] != query]
                    if len(at) >= k or radius >= 8 * len(bits):
                        break
                    radius += len(bits)
                score = np.sqrt(((points[at] - point) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], score))[:k]
                out += [(query, n, s) for n, s in zip(ids[at[best]].tolist(), score[best].tolist())]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    found = left.groupBy("i", "q").cogroup(right.groupBy("i", "q")).applyInArrow(search, "query_id long, vec_id long, score double")
    return top_rows(found.distinct(), ["query_id"], [F.asc("score"), F.asc("vec_id")], k, "rank").select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
