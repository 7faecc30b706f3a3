"""Rank tests, corrections, quantiles and the normal tail on hand-made cases."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytocohort.functions import erfc
from cytocohort.operators.box import box_points, box_stats
from cytocohort.operators.ranks import rank_histogram, value_histogram
from cytocohort.operators.resampling import permuted_rank_sums


def _arms(spark, xs, ys, group="g"):
    rows = [(group, "yes", float(v)) for v in xs] + [(group, "no", float(v)) for v in ys]
    return spark.createDataFrame(rows, "grp string, arm string, v double")


def test_erfc_matches_math(spark):
    xs = [i * 0.05 for i in range(0, 540)]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", erfc("x").alias("e"))
    for row in df.collect():
        assert row["e"] == pytest.approx(math.erfc(row["x"]), rel=1e-12, abs=1e-300)


# Golden values: U, p and q of five tests with arm sizes 993 and 975 and no ties.
GOLDEN = [
    ("cd4_t_cell", 515276.0, 0.013344218813937624, 0.06672109406968811),
    ("b_cell", 459971.0, 0.055702309738266245, 0.1392557743456656),
    ("nk_cell", 464546.0, 0.1210507982042857, 0.20175133034047618),
    ("monocyte", 466510.0, 0.16315013268752876, 0.20393766585941095),
    ("cd8_t_cell", 478176.0, 0.6390858847346418, 0.6390858847346418),
]


@pytest.mark.parametrize(
    "values, method, quartiles, whiskers, outliers",
    [
        ([1, 2, 3, 4, 5, 6, 7, 100], "linear", (2.75, 4.5, 6.25), (1, 7), 1),
        ([1, 2, 3, 4, 5, 6, 7, 100], "hazen", (2.5, 4.5, 6.5), (1, 7), 1),
        ([1, 1, 1, 100], "linear", (1, 1, 25.75), (1, 25.75), 1),
    ],
)
def test_box_cases(spark, values, method, quartiles, whiskers, outliers):
    df = spark.createDataFrame([("g", float(v)) for v in values] + [("g", None)], "grp string, v double")
    row = box_stats(df, ["grp"], "v", method).collect()[0]
    assert (row["q1"], row["median"], row["q3"]) == pytest.approx(quartiles)
    assert (row["whisker_low"], row["whisker_high"]) == pytest.approx(whiskers)
    assert row["n_outliers"] == outliers and row["n"] == len(values)
    points = box_points(df, ["grp"], "v", method)
    assert points.count() == len(values) + 1


def test_ranks_do_not_depend_on_bucketing(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=3000), 2)  # many ties
    df = spark.createDataFrame([("g", float(v)) for v in values], "grp string, v double")
    hist = value_histogram(df, ["grp"], "v", {"c": F.lit(True)})
    few = rank_histogram(hist, ["grp"], "v", ["c"], target_per_bucket=10).collect()
    one = rank_histogram(hist, ["grp"], "v", ["c"]).collect()
    below = {r["v"]: r["below_c"] for r in one}
    assert {r["v"]: r["below_c"] for r in few} == below
    srt = np.sort(values)
    for v, b in below.items():
        assert b == int(np.searchsorted(srt, v, side="left"))


def test_ranks_of_groups_cut_by_ranges_need_no_search_per_value(spark):
    rows = [(g, float(v)) for g in (None, "a", "b") for v in range(25)]
    hist = value_histogram(spark.createDataFrame(rows, "grp string, v double"), ["grp"], "v", {"c": F.lit(True)})
    ranked = rank_histogram(hist, ["grp"], "v", ["c"], target_per_bucket=10)
    assert sorted((r["grp"] or "", r["v"], r["below_c"]) for r in ranked.collect()) == [(g or "", v, int(v)) for g, v in rows]
    # A search among cuts would be a lambda function that runs for every row.
    assert "lambda" not in ranked._jdf.queryExecution().toString()


def test_shift_of_tied_values_on_either_side_of_the_middle(spark):
    rows = [("g", float(v), "yes") for v in [0] * 5 + [1] * 5] + [("g", 0.0, "no")] * 10
    df = spark.createDataFrame(rows, "k string, v double, arm string")
    from cytocohort.operators.pairwise import hodges_lehmann

    assert hodges_lehmann(df, ["k"], "v", "arm", band_rows=10).first()["shift"] == pytest.approx(0.5)


def test_permuted_rank_sums_follow_their_exact_distribution():
    counts = np.array([1, 1, 1, 3, 1, 1, 2, 1])
    scores = 2 * (np.cumsum(counts) - counts) + counts + 1
    got = permuted_rank_sums(np.random.default_rng(2), counts, scores, np.full(100_000, 4))
    every = np.array([sum(chosen) for chosen in itertools.combinations(np.repeat(scores, counts).tolist(), 4)])
    for at in np.unique(every):
        assert abs((got <= at).mean() - (every <= at).mean()) < 0.008
    assert set(got) <= set(every)


def test_permuted_rank_sums_of_many_values_are_drawn_in_runs():
    n, n1, calls = 6_400, 2_000, []

    class Counting:
        rng = np.random.default_rng(4)

        def hypergeometric(self, *args):
            calls.append(args)
            return self.rng.hypergeometric(*args)

        def random(self, size):
            return self.rng.random(size)

    got = permuted_rank_sums(Counting(), np.ones(n, np.int64), 2 * np.arange(1, n + 1), np.full(20_000, n1))
    assert len(calls) < n / 50
    assert got.mean() == pytest.approx(n1 * (n + 1), rel=1e-3)
    assert got.std() == pytest.approx(2 * math.sqrt(n1 * (n - n1) * (n + 1) / 12), rel=0.03)
