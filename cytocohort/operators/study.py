"""Joins of the normalized study tables and cohort selection.

The chain is project → subject → sample → cell_count (1:N at each step).
Dimension filters run before the joins, so only cohort subjects and samples
meet the fact table; join strategies are left to the planner and AQE, which
broadcast a side only when its measured size is below the broadcast
threshold and fall back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytocohort.cohort import Cohort
from cytocohort.operators.frequency import with_shares
from cytocohort.sources.store import StudyTables


def cohort_subjects(tables: StudyTables, cohort: Cohort | None) -> DataFrame:
    """Subjects of the cohort whose project is stored."""
    subjects = tables.subject
    if cohort is not None:
        subjects = subjects.where(cohort.subject_filter())
    return subjects.join(tables.project, "project_id", "left_semi")


def cohort_samples(tables: StudyTables, cohort: Cohort | None) -> DataFrame:
    """Samples of the cohort joined to their subject's attributes."""
    samples = tables.sample
    if cohort is not None:
        samples = samples.where(cohort.sample_filter())
    return samples.join(cohort_subjects(tables, cohort), "subject_id")


def long_rows(tables: StudyTables, cohort: Cohort | None = None) -> DataFrame:
    """One row per cell count of the kept samples, with sample, subject and
    project attributes; keys renamed to project, subject and sample."""
    rows = tables.cell_count.join(cohort_samples(tables, cohort), "sample_id")
    return rows.select(
        F.col("project_id").alias("project"),
        F.col("subject_id").alias("subject"),
        "condition",
        "age",
        "sex",
        "treatment",
        "response",
        F.col("sample_id").alias("sample"),
        "sample_type",
        "time_from_treatment_start",
        "population",
        "count",
    )


def cohort_shares(tables: StudyTables, cohort: Cohort | None) -> DataFrame:
    """Long rows of the cohort with total_count and percentage.

    Totals run over all of a sample's populations; the cohort keeps or drops
    whole samples, so filtering first does not change them.
    """
    return with_shares(long_rows(tables, cohort), key="sample")


def all_shares(tables: StudyTables) -> DataFrame:
    """Every stored count with its sample total and share (cell_count only)."""
    return with_shares(tables.cell_count)
