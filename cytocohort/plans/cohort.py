"""Cohort queries: shares of cohort samples and responder comparisons.

The default cohort is melanoma subjects on the study drug, PBMC samples,
subjects with a yes/no response, all time points pooled.  Repeated samples
of one subject are treated as independent observations; a cohort with a
single `time` compares one time point instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytocohort.cohort import DEFAULT_COHORT, Cohort
from cytocohort.functions import round_half_up
from cytocohort.operators.box import box_outliers, box_points, box_stats
from cytocohort.operators.fdr import fdr_bh
from cytocohort.operators.rank_tests import mann_whitney
from cytocohort.operators.study import cohort_shares
from cytocohort.schema import POPULATIONS
from cytocohort.sources.store import read_store

COHORT_FREQUENCY_COLUMNS = (
    "project",
    "subject",
    "sample",
    "time_from_treatment_start",
    "population",
    "count",
    "total_count",
    "percentage",
    "response",
)

SIGNIFICANCE_COLUMNS = (
    "population",
    "n_responders",
    "n_nonresponders",
    "responders_median_pct",
    "nonresponders_median_pct",
    "mannwhitney_u",
    "p_value",
    "p_value_fdr_bh",
    "significant_at_0_05_fdr",
)


def cohort_frequency_rows(spark: SparkSession, root: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    return cohort_shares(read_store(spark, root), cohort)


def cohort_frequencies(spark: SparkSession, root: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Unrounded shares of every count of the cohort's samples (9 columns)."""
    return cohort_frequency_rows(spark, root, cohort).select(*COHORT_FREQUENCY_COLUMNS)


def cohort_explorer(
    spark: SparkSession,
    root: str,
    populations: Sequence[str] | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Cohort shares restricted to chosen populations after the shares are
    computed (an empty choice gives no rows)."""
    rows = cohort_frequency_rows(spark, root, cohort)
    chosen = list(POPULATIONS if populations is None else populations)
    rows = rows.where(F.col("population").isin(*chosen)) if chosen else rows.where(F.lit(False))
    return rows.select("project", "subject", "sample", "population", "count", "percentage", "response")


def responder_tests(
    rows: DataFrame,
    keys: Sequence[str],
    medians: bool = False,
    value: str = "percentage",
    arm: str = "response",
    x: str = "yes",
    y: str = "no",
) -> DataFrame:
    """Mann-Whitney test of arm x against y per group, with the output names
    of the responder comparison."""
    tests = mann_whitney(rows, keys, value, arm, x, y, medians=medians)
    renamed = tests.withColumnRenamed("n1", "n_responders").withColumnRenamed("n2", "n_nonresponders")
    if medians:
        renamed = renamed.withColumn("responders_median_pct", round_half_up("median_x", 4)).withColumn(
            "nonresponders_median_pct", round_half_up("median_y", 4)
        )
    return renamed


def response_significance(
    spark: SparkSession, root: str, cohort: Cohort = DEFAULT_COHORT, alpha: float = 0.05
) -> DataFrame:
    """Per population: arm sizes, medians, U, p, BH-adjusted p and flag."""
    rows = cohort_frequency_rows(spark, root, cohort)
    tests = responder_tests(rows, ["population"], medians=True)
    return fdr_bh(tests, alpha=alpha).select(*SIGNIFICANCE_COLUMNS)


def significant_populations(
    spark: SparkSession, root: str, alpha: float = 0.05, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Populations whose adjusted p is at most alpha, ranked by p (ties by
    population)."""
    stats = response_significance(spark, root, cohort, alpha)
    kept = stats.where(F.col("p_value_fdr_bh").isNotNull() & (F.col("p_value_fdr_bh") <= alpha))
    rank = F.row_number().over(Window.orderBy(F.col("p_value").asc(), F.col("population").asc()))
    return kept.select("population", "p_value", rank.cast("long").alias("rank"))


def response_box_stats(spark: SparkSession, root: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Quartiles (linear), whiskers and outlier counts per population and arm."""
    rows = cohort_frequency_rows(spark, root, cohort)
    return box_stats(rows, ["population", "response"], "percentage", method="linear")


def response_box_outliers(spark: SparkSession, root: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Cohort observations beyond their box's whiskers."""
    rows = cohort_frequency_rows(spark, root, cohort)
    out = box_outliers(rows, ["population", "response"], "percentage")
    return out.select("population", "response", "sample", "percentage", "whisker_low", "whisker_high")


def cohort_box_points(
    spark: SparkSession,
    root: str,
    populations: Sequence[str] | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Every cohort observation of the chosen populations with its box
    statistics, quartiles at the Hazen position n·p − 0.5."""
    rows = cohort_explorer(spark, root, populations, cohort)
    pts = box_points(rows, ["population", "response"], "percentage", method="hazen")
    return pts.select("population", "response", "sample", "percentage", "q1", "median", "q3", "whisker_low", "whisker_high")


def response_significance_by_project(
    spark: SparkSession, root: str, cohort: Cohort = DEFAULT_COHORT, alpha: float = 0.05
) -> DataFrame:
    """The responder test per project and population, corrected per project."""
    rows = cohort_frequency_rows(spark, root, cohort)
    tests = responder_tests(rows, ["project", "population"], medians=True)
    out = fdr_bh(tests, family=["project"], alpha=alpha)
    return out.select(
        "project",
        "population",
        "responders_median_pct",
        "nonresponders_median_pct",
        "n_responders",
        "n_nonresponders",
        "mannwhitney_u",
        "p_value",
        "p_value_fdr_bh",
        "significant_at_0_05_fdr",
    )


def response_significance_by_time(
    spark: SparkSession, root: str, cohort: Cohort = DEFAULT_COHORT, alpha: float = 0.05
) -> DataFrame:
    """The responder test per time point and population, corrected per time."""
    rows = cohort_frequency_rows(spark, root, cohort)
    tests = responder_tests(rows, ["time_from_treatment_start", "population"])
    out = fdr_bh(tests, family=["time_from_treatment_start"], alpha=alpha)
    return out.select(
        "time_from_treatment_start",
        "population",
        "n_responders",
        "n_nonresponders",
        "mannwhitney_u",
        "p_value",
        "p_value_fdr_bh",
        "significant_at_0_05_fdr",
    )


def all_cohorts_significance(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """The responder test for every (condition, treatment, sample type) and
    population, with one BH family over all tests."""
    keys = ["condition", "treatment", "sample_type", "population"]
    rows = cohort_shares(read_store(spark, root), Cohort(condition=None, treatment=None, sample_type=None))
    tests = responder_tests(rows, keys)
    out = fdr_bh(tests, ties=keys, alpha=alpha)
    return out.select(
        *keys,
        "n_responders",
        "n_nonresponders",
        "mannwhitney_u",
        "p_value",
        "p_value_fdr_bh",
        "significant_at_0_05_fdr",
    )


def treatment_arm_comparison(
    spark: SparkSession,
    root: str,
    drug: str = "zelvatinib",
    control: str = "placebo",
    alpha: float = 0.05,
) -> DataFrame:
    """Study drug against control within melanoma PBMC samples, per time
    point and population, any response, one BH family over all rows."""
    cohort = Cohort(treatment=None, responses=None)
    rows = cohort_shares(read_store(spark, root), cohort).where(F.col("treatment").isin(drug, control))
    keys = ["time_from_treatment_start", "population"]
    tests = mann_whitney(rows, keys, "percentage", "treatment", drug, control)
    out = fdr_bh(tests, ties=keys, alpha=alpha, flag_name="significant")
    return out.select(
        *keys,
        F.col("n1").alias("n_drug"),
        F.col("n2").alias("n_placebo"),
        "mannwhitney_u",
        "p_value",
        "p_value_fdr_bh",
        "significant",
    )
