"""Distributed resampling: permutation tests and bootstrap intervals.

Both draw B random relabelings (or resamples) of every group without
gathering a group into one task.

A permutation test cuts the ranked values of a group into chunks of
consecutive ranks, and sampling happens in two levels:

1. Per group, one small table of chunk sizes: for every replicate b, how
   many of the n1 relabeled items fall in each chunk, a multivariate
   hypergeometric split drawn as a sequence of conditional draws, one
   vectorised numpy call per chunk over all B replicates.
2. Per chunk (one pandas task each, via `cogroup().applyInPandas`), the same
   split over the chunk's runs of values without ties and its tied values,
   giving the chunk's part of every replicate's rank sum.

A bootstrap replicate is needed only for its median.  The places of its two
middle values are drawn from their own distribution, so a replicate costs two
numbers whatever the size of the group, and only those values are looked up.

Partial results are combined with plain Spark aggregations.  A hot value is one
row with a large count, so it costs no more than any other value.  Seeds are
derived from (seed, group, chunk), so results are reproducible and independent of
partitioning.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytocohort.operators.keys import join_groups, join_on
from cytocohort.operators.ranks import quantiles, rank_histogram, ranked_values, value_histogram
from cytocohort.sources.stage import stage

CHUNK_ROWS = 512
#: Most chunks that a permuted group is cut into, so that the splits over chunks stay a small table.
MAX_CHUNKS = 256
#: Values without ties whose part of a rank sum is drawn at once.
RUN = 64


def _rng(seed: int, *parts) -> np.random.Generator:
    text = "\x1f".join(str(p) for p in parts)
    return np.random.default_rng([seed, zlib.crc32(text.encode("utf-8"))])


def hypergeometric_split(rng: np.random.Generator, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """For each replicate (entry of draws), split its draws without
    replacement over the bins of the given sizes.  Returns (bins, B)."""
    out = np.zeros((len(sizes), len(draws)), dtype=np.int64)
    remaining_items = int(sizes.sum())
    remaining = draws.astype(np.int64).copy()
    for i, size in enumerate(sizes):
        size = int(size)
        rest = remaining_items - size
        if size == 0:
            continue
        if rest == 0:
            got = remaining.copy()
        else:
            got = rng.hypergeometric(size, rest, remaining) if remaining.any() else np.zeros_like(remaining)
        out[i] = got
        remaining -= got
        remaining_items = rest
    return out


@cache
def _rank_sums(m: int) -> tuple[np.ndarray, np.ndarray]:
    """Distribution of the sum of k places drawn from 0 to m − 1 without repeats, for all k: k plus the
    probability of at most each sum, in order, and where each k starts (less its smallest sum)."""
    ways = np.zeros((m + 1, m * (m - 1) // 2 + 1))
    ways[0, 0] = 1
    for place in range(m):
        ways[1:, place:] += ways[:-1, : ways.shape[1] - place].copy()
    steps, starts, at = [], [], 0
    for k in range(m + 1):
        least = k * (k - 1) // 2
        own = ways[k, least : least + k * (m - k) + 1]
        below = np.cumsum(own) / own.sum()
        below[-1] = 1.0
        steps.append(k + below)
        starts.append(at - least)
        at += len(own)
    return np.concatenate(steps), np.array(starts)


def permuted_rank_sums(rng: np.random.Generator, counts: np.ndarray, scores: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """For each replicate (entry of draws), the sum of scores of its draws without replacement.

    counts and scores are those of consecutive distinct values; scores are twice their midranks, so they grow by two within
    a run of values that occur once.  Such a run is drawn as one: how many of its values, then the sum of their places.
    """
    sums = np.zeros(len(draws), dtype=np.int64)
    remaining, left = draws.astype(np.int64), int(counts.sum())
    start = 0
    while start < len(counts):
        stop = start + 1
        if counts[start] == 1:
            tied = np.flatnonzero(counts[start : start + RUN] != 1)
            stop = start + int(tied[0]) if len(tied) else min(start + RUN, len(counts))
        size = int(counts[start:stop].sum())
        left -= size
        got = rng.hypergeometric(size, left, remaining) if left else remaining
        sums += got * int(scores[start])
        if stop - start > 1:
            steps, starts = _rank_sums(stop - start)
            # Rounding may carry a draw past the last sum of its count.
            drawn = np.minimum(got + rng.random(len(got)), np.nextafter(got + 1.0, 0.0))
            sums += 2 * (np.searchsorted(steps, drawn, side="right") - starts[got])
        remaining = remaining - got
        start = stop
    return sums


def _key_schema(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


# --- permutation test of the rank-sum statistic ---------------------------------------


def permutation_rank_test(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    arm: str,
    x: str = "yes",
    y: str = "no",
    b: int = 10_000,
    seed: int = 17,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Monte Carlo permutation p-value of |U − n1·n2/2| per group.

    Over the non-NULL values of arms x and y: U is arm x's Mann-Whitney U
    (midranks); B relabelings keep the arm sizes; p = (1 + #{D_b ≥ D}) /
    (B + 1).  Statistics are compared as exact integers (twice the rank
    sums).  One row per group with both arms non-empty.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull() & F.col(arm).isin(x, y))
    weights = {"cx": F.col(arm) == F.lit(x), "cy": F.col(arm) == F.lit(y)}
    hist = stage(value_histogram(rows, keys, value, weights), "histogram")
    ranked = rank_histogram(hist, keys, value, ["cx", "cy"])
    ranked = stage(
        ranked.withColumn("_t", F.col("cx") + F.col("cy"))
        .withColumn("_below", F.col("below_cx") + F.col("below_cy"))
        .withColumn("_m2", F.col("_below") * 2 + F.col("_t") + 1),
        "ranks",
    )
    stats = ranked.groupBy(*keys).agg(
        F.sum("cx").cast("long").alias("n1"),
        F.sum("cy").cast("long").alias("n2"),
        F.sum(F.col("cx") * F.col("_m2")).cast("long").alias("_two_r1"),
    ).where((F.col("n1") > 0) & (F.col("n2") > 0))
    width = F.greatest(F.lit(chunk_rows), F.ceil((F.col("n1") + F.col("n2")) / F.lit(MAX_CHUNKS)))
    chunks = join_groups(ranked.where("_t > 0"), stats.select(*keys, "n1", width.alias("_width")), keys)
    chunks = chunks.withColumn("_chunk", F.floor(F.col("_below") / F.col("_width")))
    sizes = chunks.groupBy(*keys, "_chunk").agg(F.sum("_t").alias("_size"), F.first("n1").alias("n1"))

    key_fields = _key_schema(sizes, keys)
    split_schema = T.StructType([*key_fields, T.StructField("_chunk", T.LongType()), T.StructField("_k", T.ArrayType(T.LongType()))])

    def split(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk")
        group = tuple(pdf.iloc[0][k] for k in keys)
        rng = _rng(seed, "split", *group)
        n1 = int(pdf["n1"].iloc[0])
        k = hypergeometric_split(rng, pdf["_size"].to_numpy(), np.full(b, n1))
        out = pdf[keys + ["_chunk"]].copy()
        out["_k"] = list(k)
        return out

    splits = sizes.groupBy(*keys).applyInPandas(split, split_schema)

    part_schema = T.StructType([*key_fields, T.StructField("_b", T.LongType()), T.StructField("_part", T.LongType())])

    def partial(values: pd.DataFrame, split_rows: pd.DataFrame) -> pd.DataFrame:
        if values.empty or split_rows.empty:
            return pd.DataFrame({**{k: [] for k in keys}, "_b": [], "_part": []})
        values = values.sort_values(value)
        group = tuple(split_rows.iloc[0][k] for k in keys)
        chunk = int(split_rows.iloc[0]["_chunk"])
        rng = _rng(seed, "chunk", chunk, *group)
        draws = np.asarray(split_rows.iloc[0]["_k"], dtype=np.int64)
        sums = permuted_rank_sums(rng, values["_t"].to_numpy(), values["_m2"].to_numpy(), draws)
        out = pd.DataFrame({"_b": np.arange(len(draws), dtype=np.int64), "_part": sums})
        for k in keys:
            out[k] = values.iloc[0][k]
        return out[keys + ["_b", "_part"]]

    parts = (
        chunks.select(*keys, "_chunk", value, "_t", "_m2")
        .groupBy(*keys, "_chunk")
        .cogroup(splits.groupBy(*keys, "_chunk"))
        .applyInPandas(partial, part_schema)
    )
    per_b = parts.groupBy(*keys, "_b").agg(F.sum("_part").alias("_s"))
    tested = join_on(per_b, stats, keys)
    base = F.col("n1") * (F.col("n1") + 1) + F.col("n1") * F.col("n2")
    hits = tested.groupBy(*keys).agg(
        F.count_if(F.abs(F.col("_s") - base) >= F.abs(F.col("_two_r1") - base)).alias("_hits"),
        F.count(F.lit(1)).alias("b"),
    )
    out = join_on(stats, hits, keys)
    return out.select(
        *keys,
        "n1",
        "n2",
        F.col("b").cast("long").alias("b"),
        (F.col("_two_r1") / 2 - F.col("n1") * (F.col("n1") + 1) / 2).cast("double").alias("mannwhitney_u"),
        ((F.col("_hits") + 1) / (F.col("b") + 1)).alias("p_perm"),
    )


# --- bootstrap interval of a difference of medians ------------------------------------


def median_places(rng: np.random.Generator, n: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (from 0) among n sorted values of the two middle values of B resamples of size n with replacement.

    A draw is the value at place floor(n · u) with u uniform in [0, 1), so a resample's sorted values sit at the
    places of its sorted u.  The k-th smallest of n such u is Beta(k, n + 1 - k), and the one after it is the smallest of
    the n - k left above it.
    """
    k = (n + 1) // 2
    low = rng.beta(k, n + 1 - k, b)
    high = low if n % 2 else low + (1 - low) * rng.beta(1, n - k, b)
    return tuple(np.minimum((u * n).astype(np.int64), n - 1) for u in (low, high))


def bootstrap_medians(
    df: DataFrame, keys: Sequence[str], value: str, b: int, seed: int, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Median of each of B bootstrap resamples (size n, with replacement) of
    the non-NULL values of every group: keys, _b, median.

    Both middle values of a median belong to the same resample; taken from
    two resamples, their mean would vary too little.
    """
    keys = list(keys)
    ranked = ranked_values(df.where(F.col(value).isNotNull()), keys, value)
    sizes = ranked.groupBy(*keys).agg(F.sum("c").cast("long").alias("_n"))
    place_schema = T.StructType([*_key_schema(sizes, keys), *[T.StructField(c, T.LongType()) for c in ("_b", "_which", "_place")]])

    def draw(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups:
            for i, row in enumerate(batch.to_pylist()):
                rng = _rng(seed, "boot", *[row[k] for k in keys])
                for which, places in enumerate(median_places(rng, row["_n"], b)):
                    group = batch.select(keys).take(pa.array(np.full(b, i)))
                    columns = [*group.columns, pa.array(np.arange(b)), pa.array(np.full(b, which)), pa.array(places)]
                    yield pa.RecordBatch.from_arrays(columns, names=[*keys, "_b", "_which", "_place"])

    # Places meet the values that cover them within chunks of places.
    places = stage(sizes.mapInArrow(draw, place_schema), "median-places").withColumn("_chunk", F.floor(F.col("_place") / F.lit(chunk_rows)))
    last = F.col("below_c") + F.col("c") - 1
    covered = F.explode(F.sequence(F.floor(F.col("below_c") / F.lit(chunk_rows)), F.floor(last / F.lit(chunk_rows))))
    values = ranked.select(*keys, F.col(value).cast("double").alias("_v"), F.col("below_c").alias("_first"), last.alias("_last"), covered.alias("_chunk"))
    picks = join_on(values, places, [*keys, "_chunk"]).where(F.col("_place").between(F.col("_first"), F.col("_last")))
    return picks.groupBy(*keys, "_b").agg(
        ((F.max(F.when(F.col("_which") == 0, F.col("_v"))) + F.max(F.when(F.col("_which") == 1, F.col("_v")))) / 2).alias("median")
    )


def bootstrap_median_difference_ci(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    arm: str,
    x: str = "yes",
    y: str = "no",
    b: int = 2_000,
    level: float = 0.95,
    seed: int = 23,
) -> DataFrame:
    """Percentile bootstrap interval of median(x) − median(y) per group,
    resampling each arm independently; with the observed difference."""
    keys = list(keys)
    mx = bootstrap_medians(df.where(F.col(arm) == F.lit(x)), keys, value, b, seed)
    my = bootstrap_medians(df.where(F.col(arm) == F.lit(y)), keys, value, b, seed + 1)
    diffs = join_on(mx.withColumnRenamed("median", "_mx"), my.withColumnRenamed("median", "_my"), [*keys, "_b"])
    diffs = diffs.withColumn("_d", F.col("_mx") - F.col("_my"))
    lo, hi = (1 - level) / 2, (1 + level) / 2
    ci = quantiles(ranked_values(diffs, keys, "_d"), keys, "_d", {"ci_low": lo, "ci_high": hi}, n_name="b")
    weights = {"cx": F.col(arm) == F.lit(x), "cy": F.col(arm) == F.lit(y)}
    nonnull = df.where(F.col(value).isNotNull() & F.col(arm).isin(x, y))
    hist = stage(value_histogram(nonnull, keys, value, weights), "histogram")
    ranked = stage(rank_histogram(hist, keys, value, ["cx", "cy"]), "ranks")
    obs_x = quantiles(ranked, keys, value, {"_ox": 0.5}, count="cx", n_name="n1")
    obs_y = quantiles(ranked, keys, value, {"_oy": 0.5}, count="cy", n_name="n2")
    obs = join_on(obs_x, obs_y, keys)
    out = join_on(obs, ci, keys)
    return out.select(
        *keys,
        "n1",
        "n2",
        (F.col("_ox") - F.col("_oy")).alias("median_difference"),
        "ci_low",
        "ci_high",
        "b",
        F.lit(level).alias("level"),
    )


__all__ = [
    "bootstrap_median_difference_ci",
    "bootstrap_medians",
    "hypergeometric_split",
    "median_places",
    "permutation_rank_test",
    "permuted_rank_sums",
]
