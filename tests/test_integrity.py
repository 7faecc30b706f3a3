"""Integrity rules find planted faults; cohort filters reach the scans."""

from __future__ import annotations

import os

from cytocohort.plans import cohort, integrity
from cytocohort.schema import COUNT_SCHEMA, PROJECT_SCHEMA, SAMPLE_SCHEMA, SUBJECT_SCHEMA


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_planted_faults_are_found(spark, scratch):
    # A made-up store with one planted fault of each kind.
    _write(spark, scratch, "study_project", [("p1",), ("p1",)], PROJECT_SCHEMA)
    _write(
        spark,
        scratch,
        "study_subject",
        [("u1", "p1", "melanoma", 50, "X", "drug", "maybe"), ("u2", "p9", "melanoma", None, "F", "drug", None)],
        SUBJECT_SCHEMA,
    )
    _write(spark, scratch, "study_sample", [("s1", "u1", "PBMC", 0), ("s2", "u7", "PBMC", 0)], SAMPLE_SCHEMA)
    _write(
        spark,
        scratch,
        "cell_count",
        [("s1", "b_cell", 5), ("s1", "b_cell", 6), ("s1", "t_cell", 1), ("s3", "nk_cell", -2)],
        COUNT_SCHEMA,
    )
    found = {tuple(r) for r in integrity.store_integrity_check(spark, scratch).collect()}
    expected = {
        ("study_project", "project_id", "unique", "p1"),
        ("study_subject", "sex", "domain", "u1"),
        ("study_subject", "response", "domain", "u1"),
        ("study_subject", "age", "not_null", "u2"),
        ("study_subject", "project_id", "reference", "u2"),
        ("study_sample", "subject_id", "reference", "s2"),
        ("cell_count", "sample_id|population", "unique", "s1|b_cell"),
        ("cell_count", "population", "domain", "s1|t_cell"),
        ("cell_count", "count", "domain", "s3|nk_cell"),
        ("cell_count", "sample_id", "reference", "s3|nk_cell"),
    }
    assert found == expected


def test_cohort_filters_reach_the_scans(spark, sf001):
    df = cohort.cohort_frequencies(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(condition,melanoma)" in plan
    assert "EqualTo(treatment,zelva" in plan  # the plan printer truncates long filter lists
    assert "EqualTo(sample_type,PBMC)" in plan
