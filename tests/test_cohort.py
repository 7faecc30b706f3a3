"""Cohort and baseline queries on a made-up study of eleven samples, with the expected rows written out."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cytocohort.cohort import Cohort
from cytocohort.operators import keys
from cytocohort.plans import cohort, frequencies, stats
from cytocohort.sources.store import StudyTables, write_store
from tests.compare import assert_same_rows

# subject: project, condition, age, sex, treatment, response.  The project of f is not stored.
SUBJECTS = {
    "a": ("p1", "melanoma", 50, "M", "zelvatinib", "yes"),
    "c": ("p2", "melanoma", 60, "F", "zelvatinib", "no"),
    "d": ("p2", "melanoma", 70, "F", "zelvatinib", None),
    "e": ("p1", "healthy", 30, "M", "none", None),
    "f": ("p9", "melanoma", 50, "M", "zelvatinib", "yes"),
}
# sample: subject, type, time, then its counts of b_cell and monocyte (None: no such row).
SAMPLES = {
    "a0": ("a", "PBMC", 0, 10, 90),
    "a1": ("a", "PBMC", 7, 11, 89),
    "a2": ("a", "PBMC", 14, 12, 88),
    "a3": ("a", "PBMC", 21, 13, 87),
    "a4": ("a", "PBMC", 28, 60, 40),
    "aw": ("a", "WB", 0, 1, 1),
    "c0": ("c", "PBMC", 0, 30, 70),
    "c1": ("c", "PBMC", 7, 0, 0),
    "d0": ("d", "PBMC", 0, None, 5),
    "e0": ("e", "PBMC", 0, 1, 1),
    "f0": ("f", "PBMC", 0, 1, 1),
    "none": ("a", "PBMC", 0, None, None),
}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    root = os.path.join(str(tmp_path_factory.mktemp("study")), "store")
    counts = [(s, p, n) for s, row in SAMPLES.items() for p, n in zip(("b_cell", "monocyte"), row[3:]) if n is not None]
    tables = StudyTables(
        spark.createDataFrame([("p1",), ("p2",)], "project_id string"),
        spark.createDataFrame([(k, *v) for k, v in SUBJECTS.items()], "subject_id string, project_id string, condition string, age long, sex string, treatment string, response string"),
        spark.createDataFrame([(k, *v[:3]) for k, v in SAMPLES.items()], "sample_id string, subject_id string, sample_type string, time_from_treatment_start long"),
        spark.createDataFrame(counts, "sample_id string, population string, count long"),
    )
    write_store(spark, tables, root)
    return root


def rows_of(sample):
    subject, _, time, *counts = SAMPLES[sample]
    total = sum(counts)
    for population, n in zip(("b_cell", "monocyte"), counts):
        yield SUBJECTS[subject][0], subject, sample, time, population, n, total, 100.0 * n / total if total else None, SUBJECTS[subject][5]


def test_shares(spark, study):
    kept = [r for s in ("a0", "a1", "a2", "a3", "a4", "c0", "c1") for r in rows_of(s)]
    assert_same_rows(cohort.cohort_frequencies(spark, study).collect(), kept)
    pick = lambda rows: [(*r[:3], r[4], r[5], r[7], r[8]) for r in rows]
    assert_same_rows(cohort.cohort_explorer(spark, study).collect(), pick(kept))
    assert_same_rows(cohort.cohort_explorer(spark, study, ["monocyte"]).collect(), pick(r for r in kept if r[4] == "monocyte"))
    assert cohort.cohort_explorer(spark, study, []).collect() == []


def test_one_sample(spark, study):
    got = frequencies.frequency_explorer(spark, study, sample="a1").collect()
    assert sorted((r["population"], r["count"], r["percentage"]) for r in got) == [("b_cell", 11, 11.0), ("monocyte", 89, 89.0)]
    assert frequencies.frequency_explorer(spark, study, sample="absent").collect() == []


def test_boxes(spark, study):
    expected = [
        ("b_cell", "yes", 5, 11.0, 12.0, 13.0, 10.0, 13.0, 1),
        ("monocyte", "yes", 5, 87.0, 88.0, 89.0, 87.0, 90.0, 1),
        ("b_cell", "no", 1, 30.0, 30.0, 30.0, 30.0, 30.0, 0),
        ("monocyte", "no", 1, 70.0, 70.0, 70.0, 70.0, 70.0, 0),
    ]
    assert_same_rows(cohort.response_box_stats(spark, study).collect(), expected)
    assert_same_rows(cohort.response_box_outliers(spark, study).collect(), [("b_cell", "yes", "a4", 60.0, 10.0, 13.0), ("monocyte", "yes", "a4", 40.0, 87.0, 90.0)])
    points = [("b_cell", "yes", f"a{i}", p, 10.75, 12.0, 24.75, 10.0, 24.75) for i, p in enumerate((10.0, 11.0, 12.0, 13.0, 60.0))]
    points += [("b_cell", "no", s, p, 30.0, 30.0, 30.0, 30.0, 30.0) for s, p in (("c0", 30.0), ("c1", None))]
    assert_same_rows(cohort.cohort_box_points(spark, study, ["b_cell"]).collect(), points)


def test_medians_by_time(spark, study):
    expected = [(r[4], r[8], r[3], 1, int(r[7] is not None), r[7]) for s in ("a0", "a1", "a2", "a3", "a4", "c0", "c1") for r in rows_of(s)]
    assert_same_rows(stats.population_medians_by_time(spark, study).collect(), expected)


def test_tests_per_group(spark, study):
    """At day 0 there is one value per arm; at other times an arm is empty or has an undefined share."""
    by_time = {(r["time_from_treatment_start"], r["population"]): r for r in cohort.response_significance_by_time(spark, study).collect()}
    assert by_time[0, "b_cell"]["mannwhitney_u"] == 0 and by_time[0, "monocyte"]["mannwhitney_u"] == 1
    assert by_time[0, "b_cell"]["p_value"] == by_time[0, "b_cell"]["p_value_fdr_bh"] == 1
    assert all(r["p_value"] is None for (time, _), r in by_time.items() if time)
    by_project = cohort.response_significance_by_project(spark, study).collect()
    assert {(r["project"], r["n_responders"], r["n_nonresponders"], r["p_value"]) for r in by_project} == {("p1", 5, 0, None), ("p2", 0, 2, None)}
    every = {tuple(r[:4]) for r in cohort.all_cohorts_significance(spark, study).collect()}
    assert every == {("melanoma", "zelvatinib", t, p) for t in ("PBMC", "WB") for p in ("b_cell", "monocyte")}


def test_few_groups_never_shuffle_their_rows(spark, capsys):
    """Rows meet their group's statistics by a broadcast even where the planner would not choose one; many groups by a shuffle."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = spark.range(50).selectExpr("IF(id < 40, 'x', NULL) AS k", "id")
    groups = rows.groupBy("k").agg(F.count("*").alias("n"))
    for size, join in ((None, "BroadcastHashJoin"), (F.lit(keys.SENT_GROUPS), "SortMergeJoin")):
        joined = keys.join_groups(rows, groups, ["k"], size=size)
        joined.explain()
        assert join in capsys.readouterr().out
        assert sorted(r["n"] for r in joined.collect()) == [10] * 10 + [40] * 40
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
