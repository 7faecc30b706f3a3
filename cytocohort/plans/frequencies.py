"""Queries over the stored counts: shares, totals and dashboard pick lists.

Each query takes a Spark session and the root folder of a study store and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytocohort.functions import round_half_up
from cytocohort.operators import frequency
from cytocohort.operators.reshape import pivot_counts
from cytocohort.operators.study import long_rows
from cytocohort.schema import COUNT_TABLE, POPULATIONS, SAMPLE_TABLE
from cytocohort.sources.stage import stage
from cytocohort.sources.store import read_store, read_table

FREQUENCY_COLUMNS = ("sample", "total_count", "population", "count", "percentage")


def population_frequencies(spark: SparkSession, root: str, digits: int = 4) -> DataFrame:
    """Each population's share of its sample's total, for every stored
    sample, rounded to `digits` decimals (halves away from zero)."""
    shares = all_shares_of(spark, root)
    return shares.select(
        F.col("sample_id").alias("sample"),
        "total_count",
        "population",
        "count",
        round_half_up("percentage", digits).alias("percentage"),
    )


def all_shares_of(spark: SparkSession, root: str) -> DataFrame:
    return frequency.with_shares(read_table(spark, root, COUNT_TABLE))


def frequency_explorer(spark: SparkSession, root: str, sample: str | None = None) -> DataFrame:
    """Unrounded shares for all samples, or for one sample code (exact match).

    The sample filter is applied before the totals window; because the
    window is partitioned by sample, Catalyst pushes it into the scan.
    """
    counts = read_table(spark, root, COUNT_TABLE)
    if sample is not None:
        counts = counts.where(F.col("sample_id") == F.lit(sample))
    shares = frequency.with_shares(counts)
    return shares.select(F.col("sample_id").alias("sample"), "total_count", "population", "count", "percentage")


def sample_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total cells counted per stored sample (a zero total is kept)."""
    return frequency.sample_totals(read_table(spark, root, COUNT_TABLE))


def zero_total_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples whose counts sum to 0, with their subject and row count."""
    counts = read_table(spark, root, COUNT_TABLE)
    zero = (
        counts.groupBy("sample_id")
        .agg(F.sum("count").alias("_total"), F.count(F.lit(1)).alias("n_populations"))
        .where(F.col("_total") == 0)
    )
    samples = read_table(spark, root, SAMPLE_TABLE).select("sample_id", "subject_id")
    return zero.join(samples, "sample_id", "left").select("sample_id", "subject_id", "n_populations")


def explorer_pick_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sample code and population with its 1-based position
    in its list sorted by code.

    Positions are global ranks; they come from per-partition counts of a
    range-partitioned sort rather than one window over all values.
    """
    counts = read_table(spark, root, COUNT_TABLE)
    samples = counts.select(F.lit("sample").alias("list"), F.col("sample_id").alias("value")).distinct()
    pops = counts.select(F.lit("population").alias("list"), F.col("population").alias("value")).distinct()
    values = samples.unionByName(pops)
    return global_positions(values, "list", "value")


def global_positions(df: DataFrame, group: str, value: str) -> DataFrame:
    """Add `position`, the 1-based rank of value within its group (values
    distinct within a group).

    The groups are few and may be huge, so a window partitioned by group
    would run in a few tasks.  Instead rows are range-partitioned and sorted
    by (group, value) and numbered by `monotonically_increasing_id`, whose
    high bits are the partition and low bits the row index in it.  A row's
    rank is its index within its partition's run of the group plus the sizes
    of the group's runs in earlier partitions: a table of one row per
    (partition, group).
    """
    # The numbered rows are staged: both branches below must see the same
    # range bounds and row ids, which a recomputation need not reproduce.
    ordered = stage(
        df.repartitionByRange(group, value)
        .sortWithinPartitions(group, value)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))),
        "positions",
    )
    runs = ordered.groupBy("_part", group).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_size")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        "_part", group, "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_off")
    )
    position = F.col("_off") + F.col("_local") - F.col("_first") + 1
    return ordered.join(offsets, ["_part", group]).select(group, value, position.cast("long").alias("position"))


def sample_count_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored sample with one count column per population."""
    counts = read_table(spark, root, COUNT_TABLE)
    samples = read_table(spark, root, SAMPLE_TABLE)
    wide = pivot_counts(counts, ["sample_id"], POPULATIONS)
    out = samples.join(wide, "sample_id", "left")
    return out.select(
        F.col("sample_id").alias("sample"),
        F.col("subject_id").alias("subject"),
        "sample_type",
        "time_from_treatment_start",
        *POPULATIONS,
    )


def study_long_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every count with its sample, subject and project (inner joins)."""
    return long_rows(read_store(spark, root))


def top_samples_by_share(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k samples with the highest share of each population (ties by
    sample_id).  Each task keeps only its local top k per population before
    the final ranking, so no group is gathered whole."""
    shares = all_shares_of(spark, root).where(F.col("percentage").isNotNull())
    order = [F.col("percentage").desc(), F.col("sample_id").asc()]
    local = shares.withColumn("_part", F.spark_partition_id())
    local = local.withColumn(
        "_r", F.row_number().over(Window.partitionBy("_part", "population").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("population").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "population", F.col("rank").cast("long").alias("rank"), "sample_id", "percentage"
    )


def population_share_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample standard deviation, min and max of each population's
    share per sample type, with counts of defined and undefined shares."""
    shares = all_shares_of(spark, root)
    samples = read_table(spark, root, SAMPLE_TABLE).select("sample_id", "sample_type")
    rows = shares.join(samples, "sample_id")
    pct = F.col("percentage")
    return rows.groupBy("population", "sample_type").agg(
        F.count(pct).alias("n"),
        F.count_if(pct.isNull()).cast("long").alias("n_null"),
        F.avg(pct).alias("mean"),
        F.when(F.count(pct) >= 2, F.stddev_samp(pct)).alias("stddev"),
        F.min(pct).alias("min"),
        F.max(pct).alias("max"),
    )


def approx_share_quantiles(
    spark: SparkSession, root: str, probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of each population's share (Greenwald-Khanna
    sketches merged map-side), with exact n.  The rank error is at most
    n / accuracy, well inside 1% of n at the default."""
    shares = all_shares_of(spark, root)
    pct = F.col("percentage")
    agg = shares.groupBy("population").agg(
        F.count(pct).alias("n"),
        F.percentile_approx(pct, list(probs), accuracy).alias("_values"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_values").alias("value"))
    return agg.where(F.col("n") > 0).select("population", "n", F.inline(pairs)).select(
        "population", "p", "n", "value"
    )


# Reference SQL (DuckDB) stating what the queries above return, over views
# named after the stored tables.  Rounding to 4 decimals is written in exact
# integer arithmetic so that it does not depend on either engine's rounding.

SHARES_CTE = """
WITH shares AS (
    SELECT sample_id, population, count,
           CAST(SUM(count) OVER (PARTITION BY sample_id) AS BIGINT) AS total_count
    FROM cell_count
)
"""

POPULATION_FREQUENCIES_SQL = SHARES_CTE + """
SELECT sample_id AS sample, total_count, population, count,
       CASE WHEN total_count = 0 THEN NULL
            ELSE CAST((2 * CAST(count AS HUGEINT) * 1000000 + total_count) // (2 * total_count) AS DOUBLE) / 10000
       END AS percentage
FROM shares
"""

FREQUENCY_EXPLORER_SQL = SHARES_CTE + """
SELECT sample_id AS sample, total_count, population, count,
       CAST(count AS DOUBLE) * 100.0 / NULLIF(total_count, 0) AS percentage
FROM shares
"""

SAMPLE_TOTALS_SQL = """
SELECT sample_id, CAST(SUM(count) AS BIGINT) AS total_count FROM cell_count GROUP BY sample_id
"""

ZERO_TOTAL_SAMPLES_SQL = """
SELECT c.sample_id, s.subject_id, c.n_populations
FROM (SELECT sample_id, COUNT(*) AS n_populations, SUM(count) AS total
      FROM cell_count GROUP BY sample_id) c
LEFT JOIN study_sample s ON s.sample_id = c.sample_id
WHERE c.total = 0
"""

EXPLORER_PICK_LISTS_SQL = """
SELECT list, value, CAST(ROW_NUMBER() OVER (PARTITION BY list ORDER BY value COLLATE "C") AS BIGINT) AS position
FROM (SELECT DISTINCT 'sample' AS list, sample_id AS value FROM cell_count
      UNION ALL
      SELECT DISTINCT 'population' AS list, population AS value FROM cell_count)
"""

SAMPLE_COUNT_MATRIX_SQL = """
SELECT s.sample_id AS sample, s.subject_id AS subject, s.sample_type, s.time_from_treatment_start,
       MAX(CASE WHEN c.population = 'b_cell' THEN c.count END) AS b_cell,
       MAX(CASE WHEN c.population = 'cd8_t_cell' THEN c.count END) AS cd8_t_cell,
       MAX(CASE WHEN c.population = 'cd4_t_cell' THEN c.count END) AS cd4_t_cell,
       MAX(CASE WHEN c.population = 'nk_cell' THEN c.count END) AS nk_cell,
       MAX(CASE WHEN c.population = 'monocyte' THEN c.count END) AS monocyte
FROM study_sample s LEFT JOIN cell_count c ON c.sample_id = s.sample_id
GROUP BY ALL
"""

STUDY_LONG_ROWS_SQL = """
SELECT p.project_id AS project, j.subject_id AS subject, j.condition, j.age, j.sex, j.treatment, j.response,
       c.sample_id AS sample, s.sample_type, s.time_from_treatment_start, c.population, c.count
FROM cell_count c
JOIN study_sample s ON s.sample_id = c.sample_id
JOIN study_subject j ON j.subject_id = s.subject_id
JOIN study_project p ON p.project_id = j.project_id
"""

TOP_SAMPLES_BY_SHARE_SQL = SHARES_CTE + """
SELECT population, rank, sample_id, percentage FROM (
    SELECT population, sample_id, percentage,
           CAST(ROW_NUMBER() OVER (PARTITION BY population ORDER BY percentage DESC, sample_id COLLATE "C") AS BIGINT) AS rank
    FROM (SELECT population, sample_id, CAST(count AS DOUBLE) * 100.0 / NULLIF(total_count, 0) AS percentage FROM shares)
    WHERE percentage IS NOT NULL)
WHERE rank <= 10
"""

POPULATION_SHARE_SUMMARY_SQL = SHARES_CTE + """
SELECT population, sample_type, COUNT(pct) AS n, CAST(COUNT(*) - COUNT(pct) AS BIGINT) AS n_null,
       AVG(pct) AS mean, CASE WHEN COUNT(pct) >= 2 THEN STDDEV_SAMP(pct) END AS stddev,
       MIN(pct) AS min, MAX(pct) AS max
FROM (SELECT sh.population, s.sample_type, CAST(sh.count AS DOUBLE) * 100.0 / NULLIF(sh.total_count, 0) AS pct
      FROM shares sh JOIN study_sample s ON s.sample_id = sh.sample_id)
GROUP BY population, sample_type
"""
