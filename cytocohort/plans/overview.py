"""Study-wide overviews: subjects, visits, cohort sizes and share outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.operators.box import box_outliers, box_stats
from cytocohort.operators.frequency import sample_totals, with_shares
from cytocohort.sources.store import read_store

SAMPLE_RECORD = "struct<sample_id:string,time_from_treatment_start:bigint,sample_type:string,total_count:bigint>"


def response_rate_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Share of responders among subjects with a known response, per project
    and treatment."""
    subjects = read_store(spark, root).subject.where(F.col("response").isin("yes", "no"))
    out = subjects.groupBy("project_id", "treatment").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.count_if(F.col("response") == "yes").cast("long").alias("n_responders"),
    )
    return out.withColumn("response_rate", F.col("n_responders") / F.col("n_subjects"))


def cohort_size_overview(spark: SparkSession, root: str) -> DataFrame:
    """Samples and distinct subjects of every (condition, treatment, sample
    type, time) combination, with distinct responders and non-responders."""
    tables = read_store(spark, root)
    rows = tables.sample.join(tables.subject, "subject_id")
    keys = ["condition", "treatment", "sample_type", "time_from_treatment_start"]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_distinct("subject_id").alias("n_subjects"),
        F.count_distinct(F.when(F.col("response") == "yes", F.col("subject_id"))).alias("n_responders"),
        F.count_distinct(F.when(F.col("response") == "no", F.col("subject_id"))).alias("n_nonresponders"),
    )


def subject_visit_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per subject: number of samples, sorted time points (repeats kept),
    first and last time and whether a baseline sample exists.

    The list of times is one subject's visits, a handful of values; it is
    built by a grouped aggregate after partial aggregation per subject.
    """
    tables = read_store(spark, root)
    visits = tables.sample.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list("time_from_treatment_start")).alias("_times"),
        F.min("time_from_treatment_start").alias("first_time"),
        F.max("time_from_treatment_start").alias("last_time"),
        F.max((F.col("time_from_treatment_start") == 0).cast("int")).alias("_base"),
    )
    out = tables.subject.select("subject_id").join(visits, "subject_id", "left")
    return out.select(
        "subject_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_samples"),
        F.coalesce(F.col("_times"), F.array().cast("array<bigint>")).alias("times"),
        "first_time",
        "last_time",
        F.coalesce(F.col("_base") == 1, F.lit(False)).alias("has_baseline"),
    )


def subject_timelines(spark: SparkSession, root: str) -> DataFrame:
    """One nested record per subject listing its samples in time order with
    their type and total count (NULL when a sample has no counts)."""
    tables = read_store(spark, root)
    totals = sample_totals(tables.cell_count)
    samples = tables.sample.join(totals, "sample_id", "left")
    record = F.struct(
        "time_from_treatment_start", "sample_id", "sample_type", "total_count"
    )
    nested = samples.groupBy("subject_id").agg(F.sort_array(F.collect_list(record)).alias("_recs"))
    reorder = F.transform(
        "_recs",
        lambda r: F.struct(
            r["sample_id"].alias("sample_id"),
            r["time_from_treatment_start"].alias("time_from_treatment_start"),
            r["sample_type"].alias("sample_type"),
            r["total_count"].alias("total_count"),
        ),
    )
    out = tables.subject.join(nested.select("subject_id", reorder.alias("samples")), "subject_id", "left")
    return out.select(
        "subject_id",
        "project_id",
        "condition",
        "treatment",
        "response",
        F.coalesce(F.col("samples"), F.array().cast(f"array<{SAMPLE_RECORD}>")).alias("samples"),
    )


def _typed_shares(spark: SparkSession, root: str) -> DataFrame:
    tables = read_store(spark, root)
    shares = with_shares(tables.cell_count)
    return shares.join(tables.sample.select("sample_id", "sample_type", "subject_id"), "sample_id")


def study_share_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Samples whose share lies beyond the whiskers of all stored samples of
    the same type, per population."""
    shares = _typed_shares(spark, root)
    keys = ["population", "sample_type"]
    out = box_outliers(shares, keys, "percentage")
    return out.select("sample_id", "population", "sample_type", "percentage", "whisker_low", "whisker_high")


def project_population_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of shares per subject's project and population."""
    tables = read_store(spark, root)
    shares = _typed_shares(spark, root).join(tables.subject.select("subject_id", "project_id"), "subject_id")
    stats = box_stats(shares, ["project_id", "population"], "percentage")
    return stats.select("project_id", "population", "n", "q1", "median", "q3", "whisker_low", "whisker_high")


# Reference SQL (DuckDB) stating what the queries above return, over views
# named after the stored tables.

RESPONSE_RATE_BY_PROJECT_SQL = """
SELECT project_id, treatment, COUNT(*) AS n_subjects,
       CAST(COUNT(*) FILTER (WHERE response = 'yes') AS BIGINT) AS n_responders,
       COUNT(*) FILTER (WHERE response = 'yes') / COUNT(*) AS response_rate
FROM study_subject WHERE response IN ('yes', 'no') GROUP BY project_id, treatment
"""

COHORT_SIZE_OVERVIEW_SQL = """
SELECT j.condition, j.treatment, s.sample_type, s.time_from_treatment_start,
       COUNT(*) AS n_samples, COUNT(DISTINCT s.subject_id) AS n_subjects,
       COUNT(DISTINCT CASE WHEN j.response = 'yes' THEN s.subject_id END) AS n_responders,
       COUNT(DISTINCT CASE WHEN j.response = 'no' THEN s.subject_id END) AS n_nonresponders
FROM study_sample s JOIN study_subject j ON j.subject_id = s.subject_id
GROUP BY ALL
"""

SHARES_BY_TYPE_CTE = """
WITH shares AS (
    SELECT c.sample_id, c.population, s.sample_type, s.subject_id,
           CAST(c.count AS DOUBLE) * 100.0
             / NULLIF(CAST(SUM(c.count) OVER (PARTITION BY c.sample_id) AS BIGINT), 0) AS percentage
    FROM cell_count c JOIN study_sample s ON s.sample_id = c.sample_id
)
"""

STUDY_SHARE_OUTLIERS_SQL = SHARES_BY_TYPE_CTE + """
, quart AS (
    SELECT population, sample_type, QUANTILE_CONT(percentage, 0.25) AS q1, QUANTILE_CONT(percentage, 0.75) AS q3
    FROM shares WHERE percentage IS NOT NULL GROUP BY ALL
), boxes AS (
    SELECT q.population, q.sample_type,
           LEAST(q.q1, MIN(s.percentage) FILTER (WHERE s.percentage >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_low,
           GREATEST(q.q3, MAX(s.percentage) FILTER (WHERE s.percentage <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_high
    FROM quart q JOIN shares s ON s.population = q.population AND s.sample_type = q.sample_type
    GROUP BY q.population, q.sample_type, q.q1, q.q3
)
SELECT s.sample_id, s.population, s.sample_type, s.percentage, b.whisker_low, b.whisker_high
FROM shares s JOIN boxes b ON b.population = s.population AND b.sample_type = s.sample_type
WHERE s.percentage < b.whisker_low OR s.percentage > b.whisker_high
"""

PROJECT_POPULATION_BOX_STATS_SQL = SHARES_BY_TYPE_CTE + """
, rows AS (
    SELECT j.project_id, s.population, s.percentage
    FROM shares s JOIN study_subject j ON j.subject_id = s.subject_id
    WHERE s.percentage IS NOT NULL
), quart AS (
    SELECT project_id, population, COUNT(*) AS n, QUANTILE_CONT(percentage, 0.25) AS q1,
           QUANTILE_CONT(percentage, 0.5) AS median, QUANTILE_CONT(percentage, 0.75) AS q3
    FROM rows GROUP BY ALL
)
SELECT q.project_id, q.population, q.n, q.q1, q.median, q.q3,
       LEAST(q.q1, MIN(r.percentage) FILTER (WHERE r.percentage >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_low,
       GREATEST(q.q3, MAX(r.percentage) FILTER (WHERE r.percentage <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_high
FROM quart q JOIN rows r ON r.project_id = q.project_id AND r.population = q.population
GROUP BY q.project_id, q.population, q.n, q.q1, q.median, q.q3
"""
