"""Box-plot statistics: quartiles, 1.5 × IQR whiskers and outliers.

Quartiles are exact order statistics from the rank histogram; whiskers and
outlier counts are one more aggregation over the same histogram after the
per-group fences are joined on (a small table, one row per box).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.operators.keys import join_groups, join_on
from cytocohort.operators.ranks import quantiles, ranked_values
from cytocohort.sources.stage import stage

BOX_COLUMNS = ("n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def box_stats(df: DataFrame, keys: Sequence[str], value: str, method: str = "linear") -> DataFrame:
    """One row per group with at least one non-NULL value.

    Columns: keys, n, q1, median, q3, whisker_low, whisker_high, n_outliers.
    whisker_low = min(q1, smallest value ≥ q1 − 1.5·IQR), whisker_high =
    max(q3, largest value ≤ q3 + 1.5·IQR); outliers lie strictly outside.
    """
    return box_stats_ranked(ranked_values(df, list(keys), value), keys, value, method)


def box_stats_ranked(ranked: DataFrame, keys: Sequence[str], value: str, method: str = "linear") -> DataFrame:
    """Box statistics from a one-weight rank histogram (count `c`, `below_c`)."""
    keys = list(keys)
    quart = stage(quantiles(ranked, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, method=method), "quartiles")
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        *keys, "q1", "q3", (F.col("q1") - iqr * 1.5).alias("_lf"), (F.col("q3") + iqr * 1.5).alias("_hf")
    )
    v = F.col(value)
    # No value lies between a fence and its whisker, so a value is beyond the
    # whisker exactly when it is beyond the fence: one pass gives both.
    beyond = (v < F.col("_lf")) | (v > F.col("_hf"))
    within = join_groups(ranked, fences, keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("_wl"),
        F.max(F.when(v <= F.col("_hf"), v)).alias("_wh"),
        F.sum(F.when(beyond, F.col("c")).otherwise(0)).cast("long").alias("n_outliers"),
    )
    stats = join_on(quart, within, keys)
    return stats.select(
        *keys,
        "n",
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.coalesce(F.col("_wl"), F.col("q1"))).alias("whisker_low"),
        F.greatest(F.col("q3"), F.coalesce(F.col("_wh"), F.col("q3"))).alias("whisker_high"),
        "n_outliers",
    )


def box_outliers(
    df: DataFrame, keys: Sequence[str], value: str, stats: DataFrame | None = None, method: str = "linear"
) -> DataFrame:
    """Rows of df whose value lies strictly outside its group's whiskers,
    with the whiskers attached."""
    keys = list(keys)
    stats = stats if stats is not None else box_stats(df, keys, value, method)
    v = F.col(value)
    return (
        join_groups(df, stats.select(*keys, "whisker_low", "whisker_high"), keys)
        .where((v < F.col("whisker_low")) | (v > F.col("whisker_high")))
    )


def box_points(df: DataFrame, keys: Sequence[str], value: str, method: str = "hazen") -> DataFrame:
    """Every row of df with its group's box statistics; rows with a NULL
    value are kept (their box is computed from the non-NULL values)."""
    keys = list(keys)
    stats = box_stats(df, keys, value, method)
    return join_groups(df, stats, keys, "left")
