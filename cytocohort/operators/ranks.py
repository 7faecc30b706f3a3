"""Exact ranks and order statistics of grouped values, computed distributedly.

Rank tests and exact quantiles need, for every distinct value of a group, how
many values of the group lie below it.  A window ordered within the group
would put each group into a single task (five populations give five tasks at
any data size, and one hot group stalls the job).  Instead:

1. Aggregate to one row per (group, value) with a count per weight
   (e.g. per study arm).  Partial aggregation collapses repeated values
   map-side, so a value held by a third of all rows costs one row.
2. Sort these rows by group and value over all tasks: each task gets one range
   of them, of similar size however skewed the values are.
3. A running sum inside each range, plus the sums of the ranges before it, less
   what stood there when the group began, is the count `below` a value.

The result has one row per (group, value) with its counts and `below_<w>`
for every weight, from which rank sums, tie terms and any order statistic
follow by plain aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytocohort.operators.keys import join_groups
from cytocohort.sources.stage import stage

# Distinct values in a range that one running-sum task handles comfortably.
VALUES_PER_RANGE = 200_000


def value_histogram(
    df: DataFrame, keys: Sequence[str], value: str, weights: Mapping[str, Column]
) -> DataFrame:
    """One row per (keys, value), NULL values included, with a count per weight."""
    aggs = [F.count_if(cond).cast("long").alias(name) for name, cond in weights.items()]
    hist = df.groupBy(*keys, value).agg(*aggs)
    any_weight = reduce(lambda a, b: a | b, [F.col(name) > 0 for name in weights])
    return hist.where(any_weight)


def _with_running_sums(hist: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Add `_sum_<w>`, the sum of a weight over the earlier rows of the same partition."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = dict.fromkeys(weights, 0)
        for batch in batches:
            sums = []
            for w in weights:
                counts = batch.column(w).to_numpy()
                sums.append(pa.array(seen[w] + np.cumsum(counts) - counts))
                seen[w] += int(counts.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, *sums], names=[*batch.schema.names, *[f"_sum_{w}" for w in weights]])

    return hist.mapInArrow(add, hist.select("*", *[F.lit(0).cast("long").alias(f"_sum_{w}") for w in weights]).schema)


def rank_histogram(
    hist: DataFrame, keys: Sequence[str], value: str, weights: Sequence[str], target_per_bucket: int = VALUES_PER_RANGE
) -> DataFrame:
    """Add `below_<w>`, the weight's count of smaller values in the group,
    to each non-NULL row of a value histogram.

    The rows are sorted over as many ranges as give each about
    `target_per_bucket` of them; ranks are exact wherever the ranges are cut.
    The histogram is read more than once, so it should be staged.
    """
    keys = list(keys)
    hist = hist.where(F.col(value).isNotNull()).select(*keys, value, *[F.col(w).cast("long").alias(w) for w in weights])
    ranges = hist.count() // target_per_bucket + 1
    in_order = hist.repartitionByRange(ranges, *keys, value).sortWithinPartitions(*keys, value).withColumn("_range", F.spark_partition_id())
    summed = stage(_with_running_sums(in_order, weights), "running-sums")

    parts = summed.groupBy(*keys, "_range").agg(*[F.sum(w).alias(f"_tot_{w}") for w in weights], *[F.min(f"_sum_{w}").alias(f"_start_{w}") for w in weights])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *keys, "_range", *[(F.coalesce(F.sum(f"_tot_{w}").over(earlier), F.lit(0)) - F.col(f"_start_{w}")).alias(f"_off_{w}") for w in weights]
    )
    ranked = join_groups(summed, offsets, [*keys, "_range"])
    return ranked.select(
        *keys, value, *weights, *[(F.col(f"_sum_{w}") + F.col(f"_off_{w}")).cast("long").alias(f"below_{w}") for w in weights]
    )


def ranked_values(
    df: DataFrame, keys: Sequence[str], value: str, weights: Mapping[str, Column] | None = None
) -> DataFrame:
    """Rank histogram of the non-NULL values of df, with one weight `c` by
    default.  The histogram and its ranks are staged, since callers read the
    ranks from several branches."""
    weights = weights or {"c": F.lit(True)}
    hist = stage(value_histogram(df, keys, value, weights), "histogram")
    return stage(rank_histogram(hist, keys, value, list(weights)), "ranks")


def _position(n: Column, p: float, method: str) -> Column:
    if method == "linear":
        return (n - 1) * F.lit(p)
    if method == "hazen":
        return F.least(F.greatest(n * F.lit(p) - 0.5, F.lit(0.0)), n - 1)
    raise ValueError(f"unknown quantile method {method!r}")


def quantiles(
    ranked: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    count: str = "c",
    method: str = "linear",
    n_name: str = "n",
) -> DataFrame:
    """Interpolated quantiles per group from a rank histogram.

    `linear` interpolates at 0-based position (n − 1)·p; `hazen` at n·p − 0.5
    clamped to [0, n − 1].  A median falling between two values is their mean.
    Returns keys, n (the weight's count) and one column per name in probs.
    """
    keys = list(keys)
    below = f"below_{count}"
    rows = ranked.where(F.col(count) > 0)
    sizes = rows.groupBy(*keys).agg(F.sum(count).cast("long").alias(n_name))
    cols = []
    for name, p in probs.items():
        pos = _position(F.col(n_name), p, method)
        cols += [F.floor(pos).cast("long").alias(f"_lo_{name}"), F.ceil(pos).cast("long").alias(f"_hi_{name}")]
        cols.append((pos - F.floor(pos)).alias(f"_fr_{name}"))
    positions = sizes.select(*keys, n_name, *cols)
    hits = join_groups(rows, positions, keys)
    first, last = F.col(below), F.col(below) + F.col(count)

    def at(j: str) -> Column:
        return F.max(F.when((first <= F.col(j)) & (F.col(j) < last), F.col(value)))

    picked = hits.groupBy(*keys).agg(
        F.first(n_name).alias(n_name),
        *[F.first(f"_fr_{name}").alias(f"_fr_{name}") for name in probs],
        *[at(f"_lo_{name}").alias(f"_vlo_{name}") for name in probs],
        *[at(f"_hi_{name}").alias(f"_vhi_{name}") for name in probs],
    )
    out = []
    for name in probs:
        lo, hi, fr = F.col(f"_vlo_{name}"), F.col(f"_vhi_{name}"), F.col(f"_fr_{name}")
        out.append(
            F.when(fr == 0, lo)
            .when(fr == 0.5, (lo + hi) / 2)
            .otherwise(lo + (hi - lo) * fr)
            .alias(name)
        )
    return picked.select(*keys, n_name, *out)


def medians(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median (middle value, or mean of the two middle) of the non-NULL
    values per group; keys, n and the median."""
    return quantiles(ranked_values(df, keys, value), keys, value, {name: 0.5})
