"""Further statistics of the cohort: trends over time, change from baseline,
resampling tests, location shift and a response classifier."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.cohort import DEFAULT_COHORT, Cohort
from cytocohort.operators.fdr import fdr_bh
from cytocohort.operators.keys import join_on
from cytocohort.operators.logistic import logistic_fits
from cytocohort.operators.rank_tests import mann_whitney
from cytocohort.operators.ranks import medians
from cytocohort.operators.study import cohort_shares
from cytocohort.plans.cohort import cohort_frequency_rows
from cytocohort.schema import POPULATIONS
from cytocohort.sources.stage import stage
from cytocohort.sources.store import read_store


def population_medians_by_time(spark: SparkSession, root: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Median cohort share per population, response arm and time point."""
    rows = cohort_frequency_rows(spark, root, cohort)
    keys = ["population", "response", "time_from_treatment_start"]
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count("percentage").alias("n_values")
    )
    med = medians(rows, keys, "percentage").drop("n")
    return join_on(counts, med, keys, "left").select(*keys, "n", "n_values", "median")


def approx_cohort_medians(
    spark: SparkSession, root: str, cohort: Cohort = DEFAULT_COHORT, accuracy: int = 100_000
) -> DataFrame:
    """Approximate median share per population and arm from mergeable
    quantile sketches; rank error at most n / accuracy."""
    rows = cohort_frequency_rows(spark, root, cohort).where(F.col("percentage").isNotNull())
    out = rows.groupBy("population", "response").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("percentage", 0.5, accuracy).alias("approx_median"),
    )
    return out


def change_rows(spark: SparkSession, root: str, cohort: Cohort | None = None) -> DataFrame:
    """Per cohort subject, population and later time t > 0: the baseline and
    time-t shares (several samples at one time averaged) and their change."""
    cohort = cohort or Cohort(responses=None)
    rows = cohort_shares(read_store(spark, root), cohort)
    per_time = rows.groupBy("subject", "response", "population", "time_from_treatment_start").agg(
        F.avg("percentage").alias("_pct")
    )
    base = per_time.where(F.col("time_from_treatment_start") == 0).select(
        "subject", "population", F.col("_pct").alias("baseline_pct")
    )
    later = per_time.where(F.col("time_from_treatment_start") > 0).withColumnRenamed("_pct", "later_pct")
    both = later.join(base, ["subject", "population"]).where(
        F.col("baseline_pct").isNotNull() & F.col("later_pct").isNotNull()
    )
    return both.select(
        "subject",
        "population",
        "time_from_treatment_start",
        "response",
        "baseline_pct",
        "later_pct",
        (F.col("later_pct") - F.col("baseline_pct")).alias("change"),
    )


def share_change_from_baseline(spark: SparkSession, root: str) -> DataFrame:
    return change_rows(spark, root)


def change_from_baseline_significance(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Responders' against non-responders' change from baseline, per
    population and later time, with one BH family over all tests."""
    rows = change_rows(spark, root)
    keys = ["population", "time_from_treatment_start"]
    tests = mann_whitney(rows, keys, "change", "response", "yes", "no")
    out = fdr_bh(tests, ties=keys, alpha=alpha)
    return out.select(
        *keys,
        F.col("n1").alias("n_responders"),
        F.col("n2").alias("n_nonresponders"),
        "mannwhitney_u",
        "p_value",
        "p_value_fdr_bh",
        "significant_at_0_05_fdr",
    )


def hodges_lehmann_shift(spark: SparkSession, root: str, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Median of all responder − non-responder share differences per
    population, found without enumerating all pairs."""
    from cytocohort.operators.pairwise import hodges_lehmann

    rows = cohort_frequency_rows(spark, root, cohort)
    return hodges_lehmann(rows, ["population"], "percentage", "response", "yes", "no")


def permutation_response_test(
    spark: SparkSession, root: str, cohort: Cohort = DEFAULT_COHORT, b: int = 10_000, seed: int = 17
) -> DataFrame:
    """Monte Carlo permutation p-value of the rank-sum statistic per population."""
    from cytocohort.operators.resampling import permutation_rank_test

    rows = cohort_frequency_rows(spark, root, cohort)
    return permutation_rank_test(rows, ["population"], "percentage", "response", "yes", "no", b=b, seed=seed)


def bootstrap_median_difference(
    spark: SparkSession,
    root: str,
    cohort: Cohort = DEFAULT_COHORT,
    b: int = 2_000,
    level: float = 0.95,
    seed: int = 23,
) -> DataFrame:
    """Percentile bootstrap interval of median(responders) − median(non-responders)."""
    from cytocohort.operators.resampling import bootstrap_median_difference_ci

    rows = cohort_frequency_rows(spark, root, cohort)
    return bootstrap_median_difference_ci(rows, ["population"], "percentage", "response", "yes", "no", b=b, level=level, seed=seed)


# --- response classifier -------------------------------------------------------------


def baseline_features(spark: SparkSession, root: str, responses: tuple[str, ...] | None = ("yes", "no")) -> DataFrame:
    """One row per cohort subject with a baseline PBMC sample: the five
    baseline shares (several baseline samples averaged) and the response.
    Subjects with an undefined feature are left out."""
    cohort = Cohort(responses=responses, time=0)
    rows = cohort_shares(read_store(spark, root), cohort)
    if responses is None:
        rows = rows.where(F.col("response").isNull())
    wide = rows.groupBy(F.col("subject").alias("subject_id"), "response").agg(
        *[F.avg(F.when(F.col("population") == p, F.col("percentage"))).alias(p) for p in POPULATIONS]
    )
    complete = F.lit(True)
    for p in POPULATIONS:
        complete = complete & F.col(p).isNotNull()
    return wide.where(complete)


def _model() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(POPULATIONS), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[assembler, scaler, lr])


def _held_out() -> F.Column:
    return F.col("subject_id").endswith("0") | F.col("subject_id").endswith("5")


def response_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression of response on the baseline shares, trained on
    subjects whose id does not end in 0 or 5 and scoring every eligible
    subject; held_out marks the evaluation subjects."""
    features = baseline_features(spark, root).withColumn("held_out", _held_out())
    features = features.withColumn("_label", (F.col("response") == "yes").cast("double"))
    model = _model().fit(features.where(~F.col("held_out")))
    scored = model.transform(features)
    return scored.select(
        "subject_id", "response", "held_out", vector_to_array("probability")[1].alias("score")
    )


def response_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score cohort subjects with an unknown response with the model trained
    on all subjects of known response."""
    train = baseline_features(spark, root).withColumn("_label", (F.col("response") == "yes").cast("double"))
    model = _model().fit(train)
    unknown = baseline_features(spark, root, responses=None)
    scored = model.transform(unknown)
    return scored.select("subject_id", vector_to_array("probability")[1].alias("score"))


def response_odds_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per population, the odds ratio of response for each percentage point of the baseline share, adjusted for age and sex.

    The interval has 95% coverage; ratio, interval and p are NULL where the model has no unique finite maximum.
    """
    subjects = read_store(spark, root).subject.select("subject_id", F.col("age").cast("double").alias("age"), (F.col("sex") == "M").cast("double").alias("male"))
    wide = baseline_features(spark, root).join(subjects, "subject_id").withColumn("yes", (F.col("response") == "yes").cast("double"))
    rows = stage(wide.unpivot(["subject_id", "yes", "age", "male"], list(POPULATIONS), "population", "percentage"), "odds-ratio-rows")
    estimates = []
    for population, fit in logistic_fits(rows, "population", "yes", ["percentage", "age", "male"]).items():
        if fit is not None:
            b, se = float(fit[0][0]), float(fit[1][0])
            estimates.append((population, *(float(np.exp(b + z * se)) for z in (0, -1.959964, 1.959964)), math.erfc(abs(b / se) / math.sqrt(2))))
    ratios = spark.createDataFrame(estimates, "population string, odds_ratio double, ci_low double, ci_high double, p_value double")
    sizes = rows.groupBy("population").agg(F.count("*").alias("n_subjects"), F.sum("yes").cast("long").alias("n_responders"))
    return sizes.join(ratios, "population", "left")


# --- further views of the study ---------------------------------------------------------


def change_from_baseline_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of the change in share from baseline per population,
    response arm (yes/no) and later time point: the numbers behind a
    change-from-baseline chart."""
    from cytocohort.operators.box import box_stats

    rows = change_rows(spark, root).where(F.col("response").isin("yes", "no"))
    return box_stats(rows, ["population", "response", "time_from_treatment_start"], "change")


def population_share_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of the shares of every pair of populations across
    the stored samples of each sample type (samples with a zero total are
    left out).  The shares are pivoted to one row per sample first, so the
    correlations are plain grouped aggregates."""
    tables = read_store(spark, root)
    shares = cohort_shares(tables, Cohort(condition=None, treatment=None, sample_type=None, responses=None))
    wide = shares.groupBy("sample", "sample_type").agg(
        *[F.max(F.when(F.col("population") == p, F.col("percentage"))).alias(p) for p in POPULATIONS]
    )
    pairs = [(a, b) for i, a in enumerate(POPULATIONS) for b in POPULATIONS[i + 1 :]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).cast("long").alias(f"_n{i}"), F.corr(a, b).alias(f"_r{i}")]
    per_type = wide.groupBy("sample_type").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("population_a"),
                F.lit(b).alias("population_b"),
                F.col(f"_n{i}").alias("n"),
                F.col(f"_r{i}").alias("correlation"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return per_type.select("sample_type", F.inline(rows))


# Reference SQL (DuckDB) stating what share_change_from_baseline returns.

SHARE_CHANGE_FROM_BASELINE_SQL = """
WITH counted AS (
    SELECT *, SUM(count) OVER (PARTITION BY sample_id) AS total FROM cell_count
), rows AS (
    SELECT subject_id AS subject, response, population, time_from_treatment_start AS t,
           IF(total = 0, NULL, 100.0::DOUBLE * count / total) AS pct
    FROM counted
    JOIN (FROM study_sample WHERE sample_type = 'PBMC') USING (sample_id)
    JOIN (FROM study_subject WHERE (condition, treatment) = ('melanoma', 'zelvatinib')) USING (subject_id)
), per_time AS (
    SELECT subject, response, population, t, AVG(pct) AS pct FROM rows GROUP BY ALL
)
SELECT l.subject, l.population, l.t AS time_from_treatment_start, l.response,
       b.pct AS baseline_pct, l.pct AS later_pct, l.pct - b.pct AS change
FROM per_time l JOIN per_time b ON b.subject = l.subject AND b.population = l.population AND b.t = 0
WHERE l.t > 0 AND l.pct IS NOT NULL AND b.pct IS NOT NULL
"""


def _correlations_sql() -> str:
    pivot = ",\n           ".join(f"MAX(CASE WHEN population = '{p}' THEN pct END) AS {p}" for p in POPULATIONS)
    pairs = [(a, b) for i, a in enumerate(POPULATIONS) for b in POPULATIONS[i + 1 :]]
    branches = "\nUNION ALL\n".join(
        f"SELECT sample_type, '{a}' AS population_a, '{b}' AS population_b, "
        f"COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, CORR({a}, {b}) AS correlation "
        f"FROM wide GROUP BY sample_type"
        for a, b in pairs
    )
    return f"""
WITH shares AS (
    SELECT s.sample_id, s.sample_type, c.population,
           CAST(c.count AS DOUBLE) * 100.0
             / NULLIF(CAST(SUM(c.count) OVER (PARTITION BY c.sample_id) AS BIGINT), 0) AS pct
    FROM cell_count c
    JOIN study_sample s ON s.sample_id = c.sample_id
    JOIN study_subject j ON j.subject_id = s.subject_id
    JOIN study_project p ON p.project_id = j.project_id
), wide AS (
    SELECT sample_id, sample_type,
           {pivot}
    FROM shares GROUP BY sample_id, sample_type
)
{branches}
"""


# Reference SQL (DuckDB) stating what population_share_correlations returns.
POPULATION_SHARE_CORRELATIONS_SQL = _correlations_sql()

# Reference SQL (DuckDB) stating what change_from_baseline_box_stats returns.
CHANGE_FROM_BASELINE_BOX_STATS_SQL = (
    "WITH changes AS (" + SHARE_CHANGE_FROM_BASELINE_SQL + """
), rows AS (
    SELECT population, response, time_from_treatment_start AS t, change FROM changes
    WHERE response IN ('yes', 'no') AND change IS NOT NULL
), quart AS (
    SELECT population, response, t, COUNT(*) AS n, QUANTILE_CONT(change, 0.25) AS q1,
           QUANTILE_CONT(change, 0.5) AS median, QUANTILE_CONT(change, 0.75) AS q3
    FROM rows GROUP BY population, response, t
), boxes AS (
    SELECT q.population, q.response, q.t, q.n, q.q1, q.median, q.q3,
           LEAST(q.q1, MIN(r.change) FILTER (WHERE r.change >= q.q1 - 1.5 * (q.q3 - q.q1))) AS whisker_low,
           GREATEST(q.q3, MAX(r.change) FILTER (WHERE r.change <= q.q3 + 1.5 * (q.q3 - q.q1))) AS whisker_high
    FROM quart q JOIN rows r ON r.population = q.population AND r.response = q.response AND r.t = q.t
    GROUP BY q.population, q.response, q.t, q.n, q.q1, q.median, q.q3
)
SELECT b.population, b.response, b.t AS time_from_treatment_start, b.n, b.q1, b.median, b.q3,
       b.whisker_low, b.whisker_high,
       CAST(COUNT(*) FILTER (WHERE r.change < b.whisker_low OR r.change > b.whisker_high) AS BIGINT) AS n_outliers
FROM boxes b JOIN rows r ON r.population = b.population AND r.response = b.response AND r.t = b.t
GROUP BY b.population, b.response, b.t, b.n, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high
"""
)
