"""The batch analysis: compute and write every study result, then report.

One run writes a new version folder under the output root holding seven
CSV tables, the box statistics and outliers, and the baseline summary as
JSON; the folder is committed last.  The cohort and baseline rows feed
several outputs, so they are persisted for the run and released after.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytocohort.cohort import BASELINE_COHORT, DEFAULT_COHORT
from cytocohort.functions import round_half_up
from cytocohort.operators.box import box_outliers, box_stats_ranked
from cytocohort.operators.rank_tests import per_arm_ranks, rank_tests_from, two_arm_ranks
from cytocohort.operators.fdr import fdr_bh
from cytocohort.plans import baseline as bl
from cytocohort.plans.cohort import COHORT_FREQUENCY_COLUMNS, SIGNIFICANCE_COLUMNS
from cytocohort.plans.frequencies import population_frequencies
from cytocohort.session import work_path
from cytocohort.sources import fs
from cytocohort.sources.results import (
    read_result_csv,
    read_summary_json,
    write_result_csv,
    write_summary_json,
)
from cytocohort.sources.stage import stage
from cytocohort.sources.store import read_store
from cytocohort.operators.sheet import cleaned
from cytocohort.operators.study import all_shares, cohort_shares, long_rows
from cytocohort.plans.load import load_lines
from cytocohort.schema import POPULATIONS
from cytocohort.sources.sheets import first_existing, read_wide_csv

# Each written result is named after its query.
FREQUENCIES_OUT = "population_frequencies"
COHORT_OUT = "cohort_frequencies"
SIGNIFICANCE_OUT = "response_significance"
BOX_STATS_OUT = "response_box_stats"
BOX_OUTLIERS_OUT = "response_box_outliers"
BASELINE_OUT = "baseline_samples"
PER_PROJECT_OUT = "baseline_samples_per_project"
BY_RESPONSE_OUT = "baseline_subjects_by_response"
BY_SEX_OUT = "baseline_subjects_by_sex"
SUMMARY_OUT = "baseline_summary"

SIGNIFICANCE_SCHEMA = T.StructType(
    [
        T.StructField("population", T.StringType()),
        T.StructField("n_responders", T.LongType()),
        T.StructField("n_nonresponders", T.LongType()),
        T.StructField("responders_median_pct", T.DoubleType()),
        T.StructField("nonresponders_median_pct", T.DoubleType()),
        T.StructField("mannwhitney_u", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("p_value_fdr_bh", T.DoubleType()),
        T.StructField("significant_at_0_05_fdr", T.BooleanType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField(
            "subset_filter",
            T.StructType(
                [
                    T.StructField("condition", T.StringType()),
                    T.StructField("treatment", T.StringType()),
                    T.StructField("sample_type", T.StringType()),
                    T.StructField("time_from_treatment_start", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "samples_per_project",
            T.ArrayType(T.StructType([T.StructField("project", T.StringType()), T.StructField("n_samples", T.LongType())])),
        ),
        T.StructField(
            "subjects_by_response",
            T.ArrayType(T.StructType([T.StructField("response", T.StringType()), T.StructField("n_subjects", T.LongType())])),
        ),
        T.StructField(
            "subjects_by_sex",
            T.ArrayType(T.StructType([T.StructField("sex", T.StringType()), T.StructField("n_subjects", T.LongType())])),
        ),
        T.StructField(bl.MEAN_COLUMN, T.DoubleType()),
    ]
)


def run_study_report(spark: SparkSession, root: str, out_root: str, alpha: float = 0.05) -> str:
    """Compute and write every study result under a new committed version
    of out_root; returns the version folder."""
    tables = read_store(spark, root)  # fails clearly when the store is absent
    version = f"{out_root.rstrip('/')}/{fs.new_version_name()}"

    write_result_csv(population_frequencies(spark, root), f"{version}/{FREQUENCIES_OUT}", ["sample", "population"])

    cohort_rows = cohort_shares(tables, DEFAULT_COHORT).persist(StorageLevel.MEMORY_AND_DISK)
    baseline = bl.baseline_rows(spark, root, BASELINE_COHORT).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_result_csv(
            cohort_rows.select(*COHORT_FREQUENCY_COLUMNS), f"{version}/{COHORT_OUT}", ["population", "response", "sample"]
        )
        # One rank histogram of the cohort serves the tests and the boxes.
        sizes, ranked = two_arm_ranks(cohort_rows, ["population"], "percentage", "response")
        tests = fdr_bh(_renamed(rank_tests_from(sizes, ranked, ["population"], "percentage", medians=True)), alpha=alpha)
        write_result_csv(tests.select(*SIGNIFICANCE_COLUMNS), f"{version}/{SIGNIFICANCE_OUT}", ["p_value", "population"], per_group=True)
        arms = per_arm_ranks(ranked, ["population"], "percentage", "response")
        stats = box_stats_ranked(arms, ["population", "response"], "percentage")
        write_result_csv(stats, f"{version}/{BOX_STATS_OUT}", ["population", "response"], per_group=True)
        written = read_result_csv(spark, f"{version}/{BOX_STATS_OUT}", stats.schema)
        outliers = box_outliers(cohort_rows, ["population", "response"], "percentage", stats=written).select(
            "population", "response", "sample", "percentage", "whisker_low", "whisker_high"
        )
        write_result_csv(outliers, f"{version}/{BOX_OUTLIERS_OUT}", ["population", "response", "sample"])
        write_result_csv(baseline, f"{version}/{BASELINE_OUT}", ["project", "subject", "sample"])
        write_result_csv(bl.samples_per_project(baseline), f"{version}/{PER_PROJECT_OUT}", ["project"], per_group=True)
        write_result_csv(bl.subjects_by_response(baseline), f"{version}/{BY_RESPONSE_OUT}", ["response"], per_group=True)
        write_result_csv(bl.subjects_by_sex(baseline), f"{version}/{BY_SEX_OUT}", ["sex"], per_group=True)
        write_summary_json(bl.summary_of(baseline, BASELINE_COHORT), f"{version}/{SUMMARY_OUT}")
    finally:
        cohort_rows.unpersist()
        baseline.unpersist()
    fs.commit(spark, version)
    return version


def _renamed(tests: DataFrame) -> DataFrame:
    return (
        tests.withColumnRenamed("n1", "n_responders")
        .withColumnRenamed("n2", "n_nonresponders")
        .withColumn("responders_median_pct", round_half_up("median_x", 4))
        .withColumn("nonresponders_median_pct", round_half_up("median_y", 4))
    )


def headline(significance: DataFrame, summary: DataFrame) -> DataFrame:
    """One row: flagged populations in p-value order (ties by population)
    joined by ', ' or 'None', and the B-cell mean with exactly two decimals
    or 'N/A'.  Both inputs are small: one row per population and one row."""
    flagged = significance.where(F.col("significant_at_0_05_fdr")).agg(
        F.sort_array(F.collect_list(F.struct("p_value", "population"))).alias("_sig")
    )
    names = F.array_join(F.transform("_sig", lambda s: s["population"]), ", ")
    sig = flagged.select(
        F.when(F.size("_sig") > 0, names).otherwise(F.lit("None")).alias("significant_populations"),
        F.lit(1).alias("_one"),
    )
    mean = summary.agg(F.max(bl.MEAN_COLUMN).alias("_m")).select(
        F.when(F.col("_m").isNull(), F.lit("N/A")).otherwise(F.format_string("%.2f", F.col("_m"))).alias("b_cell_mean"),
        F.lit(1).alias("_one"),
    )
    return sig.join(mean, "_one").drop("_one")


def _results_of(spark: SparkSession, root: str) -> str:
    """Default folder for the results of the study in root, apart from those of other studies."""
    return work_path(spark, "study_report", hashlib.sha1(root.encode("utf-8")).hexdigest()[:12])


def study_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Entry point of the batch analysis: write every result, then return
    the headline row (significant populations and the B-cell mean)."""
    out_root = out_root or _results_of(spark, root)
    version = run_study_report(spark, root, out_root)
    significance = read_result_csv(spark, f"{version}/{SIGNIFICANCE_OUT}", SIGNIFICANCE_SCHEMA)
    summary = read_summary_json(spark, f"{version}/{SUMMARY_OUT}", SUMMARY_SCHEMA)
    return headline(significance, summary)


def load_csv(
    spark: SparkSession, csv_paths: Sequence[str], store_root: str, populations: Sequence[str] = POPULATIONS, line_breaks: bool = True
) -> None:
    """Load the first existing wide CSV sheet into a new version of the store, all or nothing."""
    lines = read_wide_csv(spark, [first_existing(spark, csv_paths)], populations, line_breaks)
    load_lines(spark, stage(cleaned(lines, populations), "sheet-lines"), store_root, populations)


def run_pipeline(spark: SparkSession, csv_paths: list[str], store_root: str, out_root: str) -> DataFrame:
    """The whole batch application: read the first existing wide CSV sheet,
    load it into a new store version (all or nothing), then write every
    analysis result; returns the headline row."""
    load_csv(spark, csv_paths, store_root)
    return study_report(spark, store_root, out_root)


def results_from_csv(
    spark: SparkSession,
    csv_paths: Sequence[str],
    populations: Sequence[str],
    store_root: str | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Take a study's wide CSV export through the load to its results: one row per population.

    The export has a count column for each of the given populations and no line breaks inside cells.  It is loaded all or
    nothing; every result is computed from the stored tables and written as in study_report.  The returned
    table adds to the responder comparison how many samples were loaded, the mean share over
    all of them, and the mean baseline count of male responders in the cohort.
    """
    store_root = store_root or work_path(spark, "csv_store", uuid.uuid4().hex)
    load_csv(spark, csv_paths, store_root, populations, line_breaks=False)
    version = run_study_report(spark, store_root, out_root or _results_of(spark, store_root))
    significance = read_result_csv(spark, f"{version}/{SIGNIFICANCE_OUT}", SIGNIFICANCE_SCHEMA)
    tables = read_store(spark, store_root)
    shares = all_shares(tables).groupBy("population").agg(F.count("*").alias("n_samples"), F.avg("percentage").alias("mean_pct"))
    men = long_rows(tables, DEFAULT_COHORT.with_(responses=("yes",), sex="M", time=BASELINE_COHORT.time))
    men = men.groupBy("population").agg(F.avg("count").alias("male_responder_baseline_mean"))
    results = shares.join(men, "population", "left").join(significance, "population", "left")
    return results.select(
        "population", "n_samples", "mean_pct", "male_responder_baseline_mean",
        *[F.coalesce(c, F.lit(0)).alias(c) if c.startswith("n_") else F.col(c) for c in SIGNIFICANCE_COLUMNS[1:]],
    )


def saved_results_view(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Read back the newest written significance table and baseline summary
    for display; outputs absent from a given out_root are empty results.
    Without out_root, the study's results are written first if there are none.

    One row per population of the significance table, with the summary's
    breakdowns and mean attached (the summary is one row).
    """
    if out_root is None:
        out_root = _results_of(spark, root)
        if fs.latest_committed(spark, out_root) is None:
            run_study_report(spark, root, out_root)
    version = fs.latest_committed(spark, out_root) or f"{out_root.rstrip('/')}/_absent"
    significance = read_result_csv(spark, f"{version}/{SIGNIFICANCE_OUT}", SIGNIFICANCE_SCHEMA)
    summary = read_summary_json(spark, f"{version}/{SUMMARY_OUT}", SUMMARY_SCHEMA)
    flat = summary.select(
        F.to_json("samples_per_project").alias("samples_per_project"),
        F.to_json("subjects_by_response").alias("subjects_by_response"),
        F.to_json("subjects_by_sex").alias("subjects_by_sex"),
        bl.MEAN_COLUMN,
    )
    return significance.withColumn("_one", F.lit(1)).join(flat.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")
