"""Hodges-Lehmann shift: the median of all pairwise differences between two arms,
found without enumerating the n1·n2 pairs.

* Chunks.  Each arm's distinct values are sorted across tasks and cut into chunks
  of neighbouring values.  The ends and sizes of the chunks alone tell how many
  differences are at most d, up to the pairs of chunks that d runs through.
  This gives a first interval that is sure to hold the median.
* Links.  Only chunks whose differences can lie in that interval are brought
  together, once.  A chunk meets a few others, so these rows grow with the
  number of values.  All pairs of other chunks lie on a known side of it.
* Narrowing.  Each round counts the differences up to `grid` evenly spaced cuts,
  where the chunks are, and keeps the part that holds the wanted rank.
* Selection.  Once an interval holds at most `band_rows` pairs, those are
  enumerated and ranked.  Pairs in an interval narrower than a relative
  1e-12 are equal to that precision, and the largest difference is taken.

A pair counts as at most d if y >= x - d in double precision, in all steps alike.
The driver keeps the ends and sizes of the chunks and a few numbers per group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytocohort.operators.keys import join_groups, join_on
from cytocohort.sources.stage import stage

GRID = 16
BAND_ROWS = 50_000
#: Distinct values in a chunk.
CHUNK_VALUES = 4_096
#: Pairs of linked chunks that a task reads: up to 32 MB.
LINKS_PER_TASK = 256

_CHUNK = "_group long, _low double, _high double, _n long, _values array<double>, _counts array<long>"


def _chunks(values: DataFrame, size: int, label: str) -> DataFrame:
    """Sorted runs of at most `size` distinct values (columns _group, _value, _count) of one group, with their ends."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            group, value, count = (batch.column(i).to_numpy() for i in range(3))
            ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
            starts = np.concatenate([np.arange(a, b, size) for a, b in zip(np.append(0, ends[:-1]), ends)]).astype(np.int64)
            stops = np.append(starts[1:], len(group))
            offsets = pa.array(np.append(starts, len(group)), pa.int32())
            columns = [group[starts], value[starts], value[stops - 1], np.add.reduceat(count, starts)]
            lists = [pa.ListArray.from_arrays(offsets, pa.array(c)) for c in (value, count)]
            yield pa.RecordBatch.from_arrays([*[pa.array(c) for c in columns], *lists], names=["_group", "_low", "_high", "_n", "_values", "_counts"])

    ordered = values.repartitionByRange("_group", "_value").sortWithinPartitions("_group", "_value")
    return stage(ordered.mapInArrow(cut, _CHUNK).withColumn("_id", F.monotonically_increasing_id()), label)


def _ends(chunks: DataFrame) -> dict[int, dict[str, np.ndarray]]:
    """Ends, sizes and ids of each group's chunks in ascending order."""
    table = chunks.select("_group", "_low", "_high", "_n", "_id").toArrow()
    columns = {name: table.column(name).to_numpy() for name in table.column_names}
    order = np.lexsort((columns["_low"], columns["_group"]))
    columns = {name: c[order] for name, c in columns.items()}
    groups, starts = np.unique(columns["_group"], return_index=True)
    stops = np.append(starts[1:], len(order))
    return {int(g): {name: c[a:b] for name, c in columns.items()} for g, a, b in zip(groups, starts, stops)}


def _first_interval(x: dict[str, np.ndarray], y: dict[str, np.ndarray], ranks: tuple[int, int]) -> tuple[float, float]:
    """An interval (lo, hi] that holds the differences of both ranks, from the ends of the chunks."""
    behind = np.append(np.cumsum(y["_n"][::-1].astype(float))[::-1], 0.0)
    at_most = lambda d: float(x["_n"] @ behind[np.searchsorted(y["_high"], x["_low"] - d)])
    at_least = lambda d: float(x["_n"] @ behind[np.searchsorted(y["_low"], x["_high"] - d)])
    least, most = float(x["_low"][0] - y["_high"][-1]), float(x["_high"][-1] - y["_low"][0])
    pad = 1e-9 * max(1.0, abs(least), abs(most), abs(float(x["_low"][0])), abs(float(x["_high"][-1])))
    lo, hi = least - pad, most + pad
    # The sums are rounded, so a cut must be clearly on its side.
    top, bottom = hi, lo
    for _ in range(50):
        middle = (lo + top) / 2
        lo, top = (middle, top) if at_most(middle) * (1 + 1e-9) < ranks[0] else (lo, middle)
        middle = (bottom + hi) / 2
        bottom, hi = (bottom, middle) if at_least(middle) * (1 - 1e-9) >= ranks[1] else (middle, hi)
    return lo, hi


def _links(x: dict[str, np.ndarray], y: dict[str, np.ndarray], lo: float, hi: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids of the chunks of both arms with differences on both sides of some cut in (lo, hi], and the number of pairs
    in other chunks that are at most every cut."""
    first = np.searchsorted(y["_high"], x["_low"] - hi)
    last = np.maximum(np.searchsorted(y["_low"], x["_high"] - lo), first)
    behind = np.append(np.cumsum(y["_n"][::-1])[::-1], 0)
    n = last - first
    own = np.repeat(np.arange(len(n)), n)
    other = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n) + first[own]
    return x["_id"][own], y["_id"][other], sum(int(a) * int(b) for a, b in zip(x["_n"], behind[last]))


def _linked_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Group, values and counts of x, values and counts of y for every pair of linked chunks."""
    for batch in batches:
        group = batch.column("_group").to_pylist()
        lists = [batch.column(name) for name in ("_x", "_cx", "_y", "_cy")]
        for i, g in enumerate(group):
            yield g, *[c[i].values.to_numpy() for c in lists]


def _counts_at(linked: DataFrame, cuts: dict[int, np.ndarray]) -> dict[tuple[int, float], int]:
    """Number of differences in linked chunks that are at most each of a group's cuts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[int]] = {}
        for g, x, cx, y, cy in _linked_chunks(batches):
            if g not in cuts:
                continue
            sums = found.setdefault(g, [0] * len(cuts[g]))
            behind = np.append(np.cumsum(cy[::-1])[::-1], 0)
            every = int(cx.sum()) * int(behind[0])
            for i, d in enumerate(cuts[g]):
                if y[0] >= x[-1] - d:
                    sums[i] += every
                elif y[-1] >= x[0] - d:
                    sums[i] += int(cx @ behind[np.searchsorted(y, x - d)])
        rows = [(g, i, n) for g, sums in found.items() for i, n in enumerate(sums)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["_group", "_cut", "_n"])

    counted = linked.mapInArrow(count, "_group long, _cut long, _n long").groupBy("_group", "_cut").agg(F.sum(F.col("_n").cast("decimal(28,0)")).alias("_n"))
    return {(r["_group"], float(cuts[r["_group"]][r["_cut"]])): int(r["_n"]) for r in counted.collect()}


def _differences_in(linked: DataFrame, bands: dict[int, list[tuple[int, float, float, bool]]]) -> DataFrame:
    """Differences in each band (rank, lo, hi, tied) of a group with their number of pairs; of a tied band only the largest
    of each pair of chunks."""

    def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g, x, cx, y, cy in _linked_chunks(batches):
            for rank, lo, hi, tied in bands.get(g, ()):
                first, last = np.searchsorted(y, x - hi), np.searchsorted(y, x - lo)
                n = last - first
                if not n.any():
                    continue
                if tied:
                    some = n > 0
                    difference, pairs = np.array([np.max(x[some] - y[first[some]])]), np.ones(1, np.int64)
                else:
                    own = np.repeat(np.arange(len(x)), n)
                    other = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n) + first[own]
                    difference, pairs = x[own] - y[other], cx[own] * cy[other]
                same = [pa.array(np.full(len(pairs), v, np.int64)) for v in (g, rank)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(difference), pa.array(pairs)], names=["_group", "_rank", "_d", "_m"])

    return linked.mapInArrow(enumerate_pairs, "_group long, _rank long, _d double, _m long")


def hodges_lehmann(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    arm: str,
    x: str = "yes",
    y: str = "no",
    grid: int = GRID,
    band_rows: int = BAND_ROWS,
    chunk_values: int = CHUNK_VALUES,
) -> DataFrame:
    """Median of all differences x − y per group (non-NULL values; both arms
    non-empty): keys, n1, n2, shift."""
    keys = list(keys)
    spark = df.sparkSession
    rows = df.where(F.col(value).isNotNull() & F.col(arm).isin(x, y))
    in_x = F.col(arm) == x
    values = stage(rows.groupBy(*keys, F.col(value).cast("double").alias("_value")).agg(F.count_if(in_x).alias("_cx"), F.count_if(~in_x).alias("_cy")), "arm-values")
    sizes = values.groupBy(*keys).agg(F.sum("_cx").alias("n1"), F.sum("_cy").alias("n2")).where("n1 > 0 AND n2 > 0").collect()
    number = T.StructField("_group", T.LongType())
    groups = spark.createDataFrame([(*[r[k] for k in keys], g) for g, r in enumerate(sizes)], T.StructType([*[values.schema[k] for k in keys], number]))
    numbered = join_groups(values, groups, keys)
    chunks = [_chunks(numbered.where(f"{c} > 0").select("_group", "_value", F.col(c).alias("_count")), chunk_values, label) for c, label in (("_cx", "hl-x"), ("_cy", "hl-y"))]
    ends = [_ends(c) for c in chunks]

    # One state per group and middle rank: each round then shrinks its interval, however many pairs are tied.
    states, known, links = {}, {}, []
    for g, r in enumerate(sizes):
        n = r["n1"] * r["n2"]
        ranks = (n + 1) // 2, n // 2 + 1
        lo, hi = _first_interval(ends[0][g], ends[1][g], ranks)
        own, other, known[g] = _links(ends[0][g], ends[1][g], lo, hi)
        links.append((own, other))
        for rank in ranks:
            states[g, rank] = {"lo": lo, "hi": hi, "below": None, "upto": None}
    pairs = pa.table({name: np.concatenate([np.empty(0, np.int64), *[p[i] for p in links]]) for i, name in enumerate(("_own", "_other"))})
    own, other = (c.select(F.col("_id").alias(i), *more) for c, i, more in (
        (chunks[0], "_own", ("_group", F.col("_values").alias("_x"), F.col("_counts").alias("_cx"))), (chunks[1], "_other", (F.col("_values").alias("_y"), F.col("_counts").alias("_cy")))))
    linked = spark.createDataFrame(pairs).join(own, "_own").join(other, "_other").drop("_own", "_other")
    linked = stage(linked.repartition(max(spark.sparkContext.defaultParallelism, len(pairs) // LINKS_PER_TASK)), "linked-chunks")

    def tied(s: dict) -> bool:
        return s["hi"] - s["lo"] <= 1e-12 * max(1.0, abs(s["hi"]))

    while active := {k: s for k, s in states.items() if s["below"] is None or (s["upto"] - s["below"] > band_rows and not tied(s))}:
        cuts: dict[int, np.ndarray] = {}
        for (g, _), s in active.items():
            cuts[g] = np.union1d(cuts.get(g, []), np.linspace(s["lo"], s["hi"], grid + 2))
        counted = _counts_at(linked, cuts)
        for (g, rank), s in active.items():
            points = [(float(d), known[g] + counted.get((g, float(d)), 0)) for d in cuts[g] if s["lo"] <= d <= s["hi"]]
            s["lo"], s["below"] = max(p for p in points if p[1] < rank)
            s["hi"], s["upto"] = min(p for p in points if p[1] >= rank)

    bands: dict[int, list[tuple[int, float, float, bool]]] = {}
    for (g, rank), s in states.items():
        bands.setdefault(g, []).append((rank, s["lo"], s["hi"], s["upto"] - s["below"] > band_rows))
    wanted = spark.createDataFrame(
        [(g, rank, s["below"], s["upto"] - s["below"] > band_rows) for (g, rank), s in states.items()], "_group long, _rank long, _below long, _tied boolean"
    )
    # A band holds at most band_rows pairs, so ranking it in one window is bounded.
    order = Window.partitionBy("_group", "_rank").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
    found = _differences_in(linked, bands).groupBy("_group", "_rank", "_d").agg(F.sum("_m").alias("_m")).withColumn("_upto", F.sum("_m").over(order))
    reached = F.col("_upto") + F.col("_below") >= F.col("_rank")
    middle = found.join(F.broadcast(wanted), ["_group", "_rank"]).groupBy("_group", "_rank").agg(
        F.when(F.first("_tied"), F.max("_d")).otherwise(F.min(F.when(reached, F.col("_d")))).alias("_d")
    )
    shifts = middle.groupBy("_group").agg(((F.min("_d") + F.max("_d")) / 2).alias("shift"))
    counts = spark.createDataFrame([(g, r["n1"], r["n2"]) for g, r in enumerate(sizes)], "_group long, n1 long, n2 long")
    return groups.join(counts, "_group").join(shifts, "_group").select(*keys, "n1", "n2", "shift")
