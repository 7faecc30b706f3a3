"""Properties checked against brute force on the small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytocohort.operators import pairwise
from cytocohort.operators.pairwise import hodges_lehmann
from cytocohort.operators.resampling import bootstrap_median_difference_ci, bootstrap_medians, permutation_rank_test
from cytocohort.plans import cohort, frequencies, stats
from cytocohort.schema import POPULATIONS
from tests.compare import assert_same_rows


def _arms(rows):
    out = {}
    for r in rows:
        if r["percentage"] is not None and r["response"] in ("yes", "no"):
            out.setdefault(r["population"], {"yes": [], "no": []})[r["response"]].append(r["percentage"])
    return out


def _reference_p(x, y):
    x, y = np.asarray(x), np.asarray(y)
    n1, n2 = len(x), len(y)
    allv = np.concatenate([x, y])
    order = allv.argsort(kind="mergesort")
    ranks = np.empty(len(allv))
    sv = allv[order]
    i = 0
    while i < len(sv):
        j = i
        while j + 1 < len(sv) and sv[j + 1] == sv[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    _, counts = np.unique(allv, return_counts=True)
    ties = float(((counts.astype(float) ** 3) - counts).sum())
    u = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    return u, min(1.0, math.erfc(max(z, 0.0) / math.sqrt(2)))


def test_significance_matches_brute_force(spark, sf001):
    rows = cohort.cohort_frequencies(spark, sf001).collect()
    got = {r["population"]: r for r in cohort.response_significance(spark, sf001).collect()}
    for pop, arms in _arms(rows).items():
        x, y = arms["yes"], arms["no"]
        pairs = sum((a > b) + 0.5 * (a == b) for a in x for b in y)
        u, p = _reference_p(x, y)
        assert got[pop]["mannwhitney_u"] == pytest.approx(pairs) == pytest.approx(u)
        assert got[pop]["p_value"] == pytest.approx(p, rel=1e-9)
        assert got[pop]["p_value"] <= got[pop]["p_value_fdr_bh"] <= 1.0
        assert got[pop]["responders_median_pct"] == pytest.approx(round(float(np.median(x)), 4), abs=1e-4)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = cohort.response_significance(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = cohort.response_significance(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(three, seventeen, rel=1e-12)


def test_shares_add_up_and_matrix_round_trips(spark, sf001):
    sums = frequencies.frequency_explorer(spark, sf001).groupBy("sample").agg(F.sum("percentage").alias("s"))
    for r in sums.where(F.col("s").isNotNull()).collect():
        assert r["s"] == pytest.approx(100.0)
    wide = frequencies.sample_count_matrix(spark, sf001)
    back = wide.unpivot(["sample"], list(POPULATIONS), "population", "count").where(F.col("count").isNotNull())
    cells = spark.read.parquet(f"{sf001}/cell_count.parquet")
    assert_same_rows(back.collect(), cells.select("sample_id", "population", "count").collect())


def test_hodges_lehmann_matches_all_pairs(spark, sf001):
    rows = cohort.cohort_frequency_rows(spark, sf001)
    got = {r["population"]: r for r in hodges_lehmann(rows, ["population"], "percentage", "response", band_rows=2_000).collect()}
    for pop, arms in _arms(rows.collect()).items():
        diffs = np.subtract.outer(np.asarray(arms["yes"]), np.asarray(arms["no"])).ravel()
        assert got[pop]["shift"] == pytest.approx(float(np.median(diffs)), rel=1e-12)
        assert (got[pop]["n1"], got[pop]["n2"]) == (len(arms["yes"]), len(arms["no"]))


def test_permutation_p_is_close_to_rank_test(spark, sf001):
    rows = cohort.cohort_frequency_rows(spark, sf001)
    perm = {r["population"]: r for r in permutation_rank_test(rows, ["population"], "percentage", "response", b=4000).collect()}
    exact = {r["population"]: r for r in cohort.response_significance(spark, sf001).collect()}
    for pop, r in perm.items():
        assert r["b"] == 4000
        assert r["mannwhitney_u"] == exact[pop]["mannwhitney_u"]
        assert abs(r["p_perm"] - exact[pop]["p_value"]) <= 0.03


def test_bootstrap_interval_brackets_the_difference(spark, sf001):
    rows = cohort.cohort_frequency_rows(spark, sf001)
    ci = bootstrap_median_difference_ci(rows, ["population"], "percentage", "response", b=400).collect()
    arms = _arms(rows.collect())
    for r in ci:
        x, y = arms[r["population"]]["yes"], arms[r["population"]]["no"]
        assert r["median_difference"] == pytest.approx(float(np.median(x) - np.median(y)))
        assert r["ci_low"] <= r["median_difference"] <= r["ci_high"]
        assert r["b"] == 400


def test_bootstrap_medians_are_distributed_as_those_of_drawn_resamples(spark):
    values = np.array([1.0, 2.0, 2.0, 2.0, 5.0, 6.0, 7.0, 9.0, 12.0, 20.0])
    rng = np.random.default_rng(5)
    for n in (9, 10):
        df = spark.createDataFrame([("g", float(v)) for v in values[:n]] + [("g", None), (None, 3.0)], "k string, v double")
        rows = bootstrap_medians(df, ["k"], "v", 20_000, seed=1).collect()
        assert [r["median"] for r in rows if r["k"] is None] == [3.0] * 20_000
        got = np.array([r["median"] for r in rows if r["k"] == "g"])
        drawn = np.median(rng.choice(values[:n], (200_000, n)), axis=1)
        assert len(got) == 20_000
        for at in np.unique(drawn):
            assert abs((got <= at).mean() - (drawn <= at).mean()) < 0.015


def test_bootstrap_of_large_groups(spark):
    rows = spark.range(60_000).selectExpr("'g' AS k", "IF(id % 2 = 0, 'yes', 'no') AS arm", "CAST(id AS double) AS v")
    got = bootstrap_median_difference_ci(rows, ["k"], "v", "arm", b=12_000).first()
    # The median of n = 30,000 values spread over a width of 60,000 has a standard error of 60,000 / (2 * sqrt(n)).
    assert got["b"] == 12_000 and got["ci_high"] - got["ci_low"] == pytest.approx(2 * 1.96 * 2**0.5 * 60_000 / (2 * 30_000**0.5), rel=0.05)


def test_change_from_baseline_rows(spark, sf001):
    rows = stats.share_change_from_baseline(spark, sf001)
    for r in rows.limit(50).collect():
        assert r["change"] == pytest.approx(r["later_pct"] - r["baseline_pct"])
        assert r["time_from_treatment_start"] > 0


def test_classifier_scores_are_probabilities(spark, sf001):
    scored = stats.response_classifier(spark, sf001).collect()
    assert scored and all(0.0 <= r["score"] <= 1.0 for r in scored)
    held = [r for r in scored if r["held_out"]]
    assert held and all(r["subject_id"][-1] in "05" for r in held)


def test_share_correlations_match_pandas(spark, sf001):
    got = {(r["sample_type"], r["population_a"], r["population_b"]): r for r in stats.population_share_correlations(spark, sf001).collect()}
    wide = (
        frequencies.frequency_explorer(spark, sf001)
        .join(spark.read.parquet(f"{sf001}/study_sample.parquet").withColumnRenamed("sample_id", "sample"), "sample")
        .toPandas()
        .pivot_table(index=["sample", "sample_type"], columns="population", values="percentage")
        .reset_index()
    )
    for (kind, a, b), row in got.items():
        part = wide[wide["sample_type"] == kind][[a, b]].dropna()
        assert row["n"] == len(part)
        if len(part) > 2:
            assert row["correlation"] == pytest.approx(part[a].corr(part[b]), rel=1e-9)


def test_change_box_stats_cover_arms_and_times(spark, sf001):
    rows = stats.change_from_baseline_box_stats(spark, sf001).collect()
    assert rows and {r["response"] for r in rows} <= {"yes", "no"}
    assert all(r["time_from_treatment_start"] > 0 and r["whisker_low"] <= r["q1"] <= r["median"] <= r["q3"] for r in rows)


@pytest.mark.parametrize("decimals", [0, 1, 12])
def test_hodges_lehmann_brings_only_few_chunks_together(spark, monkeypatch, decimals):
    rng = np.random.default_rng(5)
    arms = {g: {"yes": rng.normal(2, 3, 900).round(decimals), "no": rng.exponential(4, 1_101).round(decimals)} for g in ("a", None)}
    rows = [(g, float(v), arm) for g, both in arms.items() for arm, values in both.items() for v in values]
    df = spark.createDataFrame([*rows, ("a", None, "yes"), ("one arm", 1.0, "no")], "g string, v double, arm string")
    met = []
    links = pairwise._links
    monkeypatch.setattr(pairwise, "_links", lambda *args: met.append(links(*args)) or met[-1])
    got = {r["g"]: r["shift"] for r in hodges_lehmann(df, ["g"], "v", "arm", band_rows=500, chunk_values=10).collect()}
    assert got == pytest.approx({g: float(np.median(np.subtract.outer(both["yes"], both["no"]))) for g, both in arms.items()}, rel=1e-12, abs=1e-12)
    # Of about 90 x 110 pairs of chunks in each group, a chunk meets a few.
    assert len(met) == 2 and all(len(own) < 15 * 110 for own, _, _ in met)
