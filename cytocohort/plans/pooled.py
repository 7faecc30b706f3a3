"""One estimate from several studies: how responders' shares differ, allowing for differences between projects.

Every project gives its own difference and its variance.  They are combined by a random-effects model (DerSimonian and
Laird): the more projects disagree beyond chance, the more evenly they are weighted and the wider the interval gets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytocohort.cohort import DEFAULT_COHORT, Cohort
from cytocohort.operators import sheet as sh
from cytocohort.operators.study import cohort_shares
from cytocohort.plans.load import load_lines
from cytocohort.schema import sheet_columns
from cytocohort.session import work_path
from cytocohort.sources import fs
from cytocohort.sources.stage import stage
from cytocohort.sources.store import StudyTables, read_store

#: Half the width of a 95% interval of the standard normal distribution.
NORMAL_95 = 1.959964


def project_effects(studies: Sequence[StudyTables], panel: DataFrame, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Difference of mean shares between responders and others in every project: study, project, population, n, d, v.

    A subject counts once, with the mean share over its samples; shares are of the populations listed in panel.  Projects
    with fewer than two subjects of a response, or without any variance, have no row.
    """
    rows = None
    for number, tables in enumerate(studies):
        counts = tables.cell_count.join(panel.select("population"), "population", "left_semi")
        own = cohort_shares(replace(tables, cell_count=counts), cohort).select(F.lit(number).alias("study"), "project", "subject", "response", "population", "percentage")
        rows = own if rows is None else rows.unionByName(own)
    subjects = rows.where("percentage IS NOT NULL").groupBy("study", "project", "population", "subject", "response").agg(F.avg("percentage").alias("value"))
    arms = []
    for name in ("yes", "no"):
        value = F.when(F.col("response") == name, F.col("value"))
        arms += [F.count(value).alias(f"n_{name}"), F.avg(value).alias(f"mean_{name}"), F.var_samp(value).alias(f"var_{name}")]
    effects = subjects.groupBy("study", "project", "population").agg(*arms).where("n_yes > 1 AND n_no > 1")
    return effects.selectExpr("study", "project", "population", "n_yes + n_no AS n", "mean_yes - mean_no AS d", "var_yes / n_yes + var_no / n_no AS v").where("v > 0")


def combined_effects(effects: DataFrame) -> DataFrame:
    """Random-effects estimate of each population from the differences d and variances v of its projects."""
    each = Window.partitionBy("population")
    weighted = effects.withColumn("w", 1 / F.col("v")).withColumn("mean", F.sum(F.expr("w * d")).over(each) / F.sum("w").over(each))
    spread = F.sum(F.expr("w * pow(d - mean, 2)")).over(each)
    room = F.sum("w").over(each) - F.sum(F.expr("w * w")).over(each) / F.sum("w").over(each)
    k = F.count("*").over(each)
    tau2 = F.when(k > 1, F.greatest(F.lit(0.0), (spread - k + 1) / F.nullif(room, F.lit(0.0)))).otherwise(0.0)
    totals = weighted.withColumn("tau2", tau2).withColumn("u", 1 / (F.col("v") + F.col("tau2"))).groupBy("population").agg(
        F.count("*").alias("n_projects"), F.sum("n").alias("n_subjects"), (F.sum(F.expr("u * d")) / F.sum("u")).alias("effect"), (NORMAL_95 / F.sqrt(F.sum("u"))).alias("half"), F.max("tau2").alias("tau2")
    )
    return totals.selectExpr("population", "n_projects", "n_subjects", "effect", "effect - half AS ci_low", "effect + half AS ci_high", "tau2")


def pooled_response_effect(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Combine the stored study with the wide export of a second one (study_export), which is loaded all or nothing first.

    The export may hold more populations; shares are of those in cell_panel, so that both studies measure the same.
    """
    export = spark.read.parquet(f"{root}/study_export.parquet").withColumn("file_name", F.lit("study_export"))
    populations = [c for c in export.columns if c not in (*sh.LINE_KEY, *sheet_columns(()))]
    store_root = store_root or work_path(spark, "export_store", fs.new_version_name())
    load_lines(spark, stage(sh.cleaned(export.repartition(*sh.LINE_KEY), populations), "sheet-lines"), store_root, populations)
    panel = spark.read.parquet(f"{root}/cell_panel.parquet")
    return combined_effects(project_effects([read_store(spark, root), read_store(spark, store_root)], panel))
