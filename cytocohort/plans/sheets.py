"""Checks and reshapes of the received count sheets and their file manifest.

Every query reads the sheet table with its declared schema.  Violation
queries find breaches in one pass over the lines and de-duplicate only the
(small) breach rows, since a line delivered twice yields identical breaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytocohort.functions import clean, is_token, whole_value
from cytocohort.operators import sheet as sh
from cytocohort.operators.validate import require_columns
from cytocohort.schema import (
    MANDATORY_SHEET_COLUMNS,
    MANIFEST_SCHEMA,
    MANIFEST_TABLE,
    MISSING_TOKENS,
    POPULATIONS,
    SHEET_SCHEMA,
    SHEET_STUDY_COLUMNS,
    SHEET_TABLE,
)
from cytocohort.sources import fs
from cytocohort.sources.store import StoreNotFoundError

CODE_COLUMNS = ("project", "subject", "condition", "sex", "treatment", "response", "sample", "sample_type")
CELL_COLUMNS = ("file_name", "line_no", "column", "raw_value")
DAY_MICROS = 86_400 * 1_000_000


def read_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The received sheet lines, read with the declared schema after the
    required columns are checked by name (extra columns are ignored)."""
    path = f"{root.rstrip('/')}/{SHEET_TABLE}.parquet"
    if not fs.exists(spark, path):
        raise StoreNotFoundError(f"no received sheets under {root!r}")
    found = spark.read.parquet(path)
    require_columns(found, [f.name for f in SHEET_SCHEMA.fields if f.name != "notes"])
    return spark.read.schema(SHEET_SCHEMA).parquet(path)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{MANIFEST_TABLE}.parquet"
    if not fs.exists(spark, path):
        raise StoreNotFoundError(f"no file manifest under {root!r}")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def _cells(sheet: DataFrame, found) -> DataFrame:
    return (
        sheet.select("file_name", "line_no", F.explode(found).alias("cell"))
        .select("file_name", "line_no", "cell.column", "cell.raw_value")
        .distinct()
    )


def sheet_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Missing mandatory cells, one row per (line, column), with the raw cell."""
    lines = read_sheet(spark, root)
    return _cells(lines, sh.missing_cells(lines, MANDATORY_SHEET_COLUMNS))


def sheet_domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Present cells outside their allowed values (sex, response, negative counts)."""
    lines = read_sheet(spark, root)
    return _cells(lines, sh.domain_cells(lines))


def sheet_type_errors(spark: SparkSession, root: str) -> DataFrame:
    """Present age, time and count cells that are not whole numbers."""
    lines = read_sheet(spark, root)
    return _cells(lines, sh.type_cells(lines))


def sheet_projects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-missing project codes over all lines, as stored and in order."""
    lines = read_sheet(spark, root)
    return lines.select(clean("project").alias("project_id")).where(F.col("project_id").isNotNull()).distinct().orderBy("project_id")


def sheet_repeated_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sample codes on two or more distinct lines, with their line count,
    number of distinct study contents and first and last file.

    A line's study content is compared by its 128-bit digest, so the wide text
    never moves.  JSON keeps NULL apart from text and columns apart from each other."""
    content = F.to_json(F.struct(*[F.col(c) for c in SHEET_STUDY_COLUMNS]), {"ignoreNullFields": "false"})
    lines = read_sheet(spark, root).select(clean("sample").alias("sample"), "file_name", "line_no", F.unhex(F.md5(content)).alias("_content"))
    versions = lines.where("sample IS NOT NULL").distinct().groupBy("sample", "_content").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("file_name").alias("_first"), F.max("file_name").alias("_last")
    )
    per = versions.groupBy("sample").agg(
        F.sum("_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"), F.min("_first").alias("first_file"), F.max("_last").alias("last_file")
    )
    return per.where(F.col("n_lines") > 1)


def sheet_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Codes spelled unlike their usual spelling, from which they differ only in case or outer white space.

    Exact cohort filters miss such lines.  The usual spelling is the one on most lines, of equals the smallest text.
    One row per column and other spelling, with the lines of both."""
    lines = read_sheet(spark, root).select("file_name", "line_no", *CODE_COLUMNS).dropDuplicates(["file_name", "line_no"])
    cells = F.array(*[F.struct(F.lit(c).alias("column"), clean(c).alias("found")) for c in CODE_COLUMNS])
    spellings = lines.select(F.inline(cells)).where("found IS NOT NULL").groupBy("column", "found").agg(F.count(F.lit(1)).alias("n_lines"))
    code = F.lower(F.regexp_replace("found", r"(?U)^\s+|\s+\z", ""))
    ranked = Window.partitionBy("column", code).orderBy(F.desc("n_lines"), "found")
    usual = spellings.withColumn("first", F.first(F.struct("found", "n_lines")).over(ranked))
    return usual.where("found <> first.found").select("column", "found", F.col("first.found").alias("usual"), "n_lines", F.col("first.n_lines").alias("n_usual"))


def sheet_missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per text column: distinct lines, NULL cells, token cells and missing.

    Lines are reduced to two flags per column before the de-duplication
    shuffle, so the wide text never moves."""
    lines = read_sheet(spark, root)
    columns = [*SHEET_STUDY_COLUMNS, "notes"]
    flags = lines.select(
        "file_name",
        "line_no",
        *[F.col(c).isNull().alias(f"_n_{i}") for i, c in enumerate(columns)],
        *[is_token(c).alias(f"_t_{i}") for i, c in enumerate(columns)],
    ).dropDuplicates(["file_name", "line_no"])
    sums = flags.agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col(f"_n_{i}")).alias(f"_n_{i}") for i in range(len(columns))],
        *[F.count_if(F.col(f"_t_{i}")).alias(f"_t_{i}") for i in range(len(columns))],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"_n_{i}").alias("n_null"), F.col(f"_t_{i}").alias("n_token"))
            for i, c in enumerate(columns)
        ]
    )
    out = sums.select("n_lines", F.inline(rows))
    return out.select(
        "column",
        "n_lines",
        F.col("n_null").cast("long").alias("n_null"),
        F.col("n_token").cast("long").alias("n_token"),
        (F.col("n_null") + F.col("n_token")).cast("long").alias("n_missing"),
    )


def subject_first_rows(spark: SparkSession, root: str) -> DataFrame:
    """The subject table a load would build: each subject code's attributes
    from its first line in file order, raw text with missing cells NULL."""
    lines = sh.cleaned(read_sheet(spark, root))
    first = sh.first_lines(lines, "subject", ["project", "condition", "age", "sex", "treatment", "response"])
    return first


def subject_row_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Subjects whose distinct lines disagree on an attribute, with the
    sorted names of the disagreeing attributes."""
    lines = sh.cleaned(read_sheet(spark, root)).where(F.col("subject").isNotNull())
    # Ages compare as whole numbers when whole ('61' equals '61.0').
    age_key = F.coalesce(F.col("age_value").cast("string"), F.col("age"))
    attrs = {
        "age": age_key,
        "condition": F.col("condition"),
        "project": F.col("project"),
        "response": F.col("response"),
        "sex": F.col("sex"),
        "treatment": F.col("treatment"),
    }
    per = lines.groupBy("subject").agg(
        F.count_distinct("file_name", "line_no").alias("n_lines"),
        *[F.count_distinct(F.struct(expr.alias("v"))).alias(f"_d_{name}") for name, expr in attrs.items()],
    )
    conflicting = F.array_compact(F.array(*[F.when(F.col(f"_d_{name}") > 1, F.lit(name)) for name in attrs]))
    out = per.select("subject", "n_lines", conflicting.alias("conflicting_columns"))
    return out.where(F.size("conflicting_columns") > 0)


def sheet_long_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct line and population with the raw count text and
    its whole-number value (NULL when missing or not whole)."""
    lines = read_sheet(spark, root).select("file_name", "line_no", "sample", *POPULATIONS)
    lines = lines.dropDuplicates(["file_name", "line_no"])
    pairs = F.array(*[F.struct(F.lit(p).alias("population"), clean(p).alias("raw_count")) for p in POPULATIONS])
    long = lines.select("file_name", "line_no", clean("sample").alias("sample"), F.inline(pairs))
    return long.withColumn("count", whole_value("raw_count"))


def file_manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per file in the manifest or the sheets: declared and received lines,
    repeated deliveries and a status."""
    manifest = read_manifest(spark, root).select("file_name", "declared_rows", F.lit(True).alias("_listed"))
    received = read_sheet(spark, root).groupBy("file_name").agg(
        F.count_distinct("line_no").alias("_lines"), F.count(F.lit(1)).alias("_rows")
    )
    both = manifest.join(received, "file_name", "full")
    n_lines = F.coalesce(F.col("_lines"), F.lit(0))
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(n_lines == 0, "empty")
        .when(F.col("declared_rows").isNull(), "undeclared")
        .when(F.col("declared_rows") != n_lines, "mismatch")
        .otherwise("ok")
    )
    return both.select(
        "file_name",
        "declared_rows",
        n_lines.cast("long").alias("n_lines"),
        (F.coalesce(F.col("_rows"), F.lit(0)) - n_lines).cast("long").alias("n_repeats"),
        status.alias("status"),
    )


def _delay_micros():
    return F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("exported_at"))


def late_files(spark: SparkSession, root: str, late_after_days: float = 7.0) -> DataFrame:
    """Files received more than late_after_days after export, with their
    delay in hours and distinct received lines."""
    manifest = read_manifest(spark, root)
    late = manifest.where(_delay_micros() > F.lit(int(late_after_days * DAY_MICROS)))
    received = read_sheet(spark, root).groupBy("file_name").agg(F.count_distinct("line_no").alias("_lines"))
    out = late.join(received, "file_name", "left")
    return out.select(
        "file_name",
        "site_code",
        "exported_at",
        "received_at",
        (_delay_micros() / F.lit(3_600_000_000.0)).alias("delay_hours"),
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("n_lines"),
    )


def site_quality_report(spark: SparkSession, root: str, late_after_days: float = 7.0) -> DataFrame:
    """Per site: listed and late files, distinct lines and lines breaking a
    not-null, domain or type rule."""
    manifest = read_manifest(spark, root)
    lines = read_sheet(spark, root)
    bad = (
        (F.size(sh.missing_cells(lines, MANDATORY_SHEET_COLUMNS)) > 0)
        | (F.size(sh.domain_cells(lines)) > 0)
        | (F.size(sh.type_cells(lines)) > 0)
    )
    per_line = lines.groupBy("file_name", "line_no").agg(F.max(bad.cast("int")).alias("_bad"))
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_bad").alias("_bad_lines")
    )
    files = manifest.select(
        "file_name",
        "site_code",
        (_delay_micros() > F.lit(int(late_after_days * DAY_MICROS))).alias("_late"),
    ).join(per_file, "file_name", "left")
    out = files.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if("_late").cast("long").alias("n_late_files"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum("_bad_lines"), F.lit(0)).cast("long").alias("n_bad_lines"),
    )
    return out.withColumn(
        "bad_share", F.when(F.col("n_lines") > 0, F.col("n_bad_lines") / F.col("n_lines"))
    )


def resent_sample_changes(spark: SparkSession, root: str) -> DataFrame:
    """Samples on two or more distinct lines whose first and last line (file
    order) differ in a raw count, one row per differing population."""
    lines = read_sheet(spark, root).withColumn("_code", clean("sample")).where(F.col("_code").isNotNull())
    payload = F.struct(*[F.col(p) for p in POPULATIONS], F.col("file_name"))
    per = lines.groupBy("_code").agg(
        F.count_distinct("file_name", "line_no").alias("_n"),
        F.min_by(payload, sh.file_order()).alias("_first"),
        F.max_by(payload, sh.file_order()).alias("_last"),
    ).where(F.col("_n") > 1)
    diffs = F.array(
        *[
            F.when(
                ~F.col(f"_first.{p}").eqNullSafe(F.col(f"_last.{p}")),
                F.struct(
                    F.lit(p).alias("population"),
                    F.col(f"_first.{p}").alias("first_count"),
                    F.col(f"_last.{p}").alias("last_count"),
                ),
            )
            for p in POPULATIONS
        ]
    )
    out = per.select(
        F.col("_code").alias("sample"),
        F.col("_first.file_name").alias("first_file"),
        F.col("_last.file_name").alias("last_file"),
        F.explode(F.array_compact(diffs)).alias("d"),
    )
    return out.select("sample", "d.population", "d.first_count", "d.last_count", "first_file", "last_file")


def approx_subjects_per_project(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog++ estimate of distinct subject codes
    per project (relative standard deviation `rsd`)."""
    lines = read_sheet(spark, root).select(clean("project").alias("project"), clean("subject").alias("subject"))
    kept = lines.where(F.col("project").isNotNull() & F.col("subject").isNotNull())
    return kept.groupBy("project").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("subject", rsd).alias("approx_subjects"),
    )


# Reference SQL (DuckDB) stating what the queries above return, over views
# named after the tables.  Per-column checks are written out from the column
# lists into UNION ALL branches.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WHOLE_SQL = r"'^-?[0-9]+(\.0*)?$'"


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS_SQL}))"


def _cells_sql(columns, condition) -> str:
    branches = [
        f"SELECT file_name, line_no, '{c}' AS \"column\", {c} AS raw_value FROM count_sheet WHERE {condition(c)}"
        for c in columns
    ]
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(branches) + "\n)"


SHEET_NULL_VIOLATIONS_SQL = _cells_sql(MANDATORY_SHEET_COLUMNS, _missing_sql)

SHEET_TYPE_ERRORS_SQL = _cells_sql(
    ("age", "time_from_treatment_start", *POPULATIONS),
    lambda c: f"NOT {_missing_sql(c)} AND NOT regexp_matches({c}, {_WHOLE_SQL})",
)

SHEET_DOMAIN_VIOLATIONS_SQL = (
    "SELECT DISTINCT * FROM (\n"
    + "\nUNION ALL\n".join(
        [
            f"SELECT file_name, line_no, 'sex' AS \"column\", sex AS raw_value FROM count_sheet "
            f"WHERE NOT {_missing_sql('sex')} AND sex NOT IN ('M', 'F')",
            f"SELECT file_name, line_no, 'response', response FROM count_sheet "
            f"WHERE NOT {_missing_sql('response')} AND response NOT IN ('yes', 'no')",
        ]
        + [
            f"SELECT file_name, line_no, '{p}', {p} FROM count_sheet WHERE NOT {_missing_sql(p)} "
            f"AND regexp_matches({p}, {_WHOLE_SQL}) AND TRY_CAST(regexp_extract({p}, '^(-?[0-9]+)', 1) AS BIGINT) < 0"
            for p in POPULATIONS
        ]
    )
    + "\n)"
)

SHEET_PROJECTS_SQL = f"""
SELECT DISTINCT project AS project_id FROM count_sheet WHERE NOT {_missing_sql('project')}
"""

SHEET_MISSING_VALUE_PROFILE_SQL = (
    "WITH lines AS (SELECT DISTINCT * FROM count_sheet)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", COUNT(*) AS n_lines, "
        f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
        f"CAST(COUNT(*) FILTER (WHERE {c} IN ({_TOKENS_SQL})) AS BIGINT) AS n_token, "
        f"CAST(COUNT(*) FILTER (WHERE {_missing_sql(c)}) AS BIGINT) AS n_missing FROM lines"
        for c in (*SHEET_STUDY_COLUMNS, "notes")
    )
)

SHEET_SPELLING_VARIANTS_SQL = f"""
WITH lines AS (SELECT DISTINCT file_name, line_no, {", ".join(CODE_COLUMNS)} FROM count_sheet),
cells AS (UNPIVOT lines ON {", ".join(CODE_COLUMNS)} INTO NAME "column" VALUE found),
spellings AS (
    SELECT "column", found, lower(regexp_replace(found, '^\\s+|\\s+$', '', 'g')) AS code, COUNT(*) AS n_lines
    FROM cells WHERE NOT {_missing_sql('found')} GROUP BY ALL
)
SELECT s."column", s.found, u.found AS usual, s.n_lines, u.n_lines AS n_usual
FROM spellings s
JOIN (SELECT DISTINCT ON ("column", code) * FROM spellings ORDER BY "column", code, n_lines DESC, found) u
  ON s."column" = u."column" AND s.code = u.code AND s.found <> u.found
"""

SHEET_REPEATED_SAMPLES_SQL = f"""
WITH lines AS (SELECT DISTINCT * EXCLUDE (notes) FROM count_sheet WHERE NOT {_missing_sql('sample')})
SELECT sample, COUNT(*) AS n_lines,
       COUNT(DISTINCT ({", ".join(SHEET_STUDY_COLUMNS)})) AS n_versions,
       MIN(file_name) AS first_file, MAX(file_name) AS last_file
FROM lines GROUP BY sample HAVING COUNT(*) > 1
"""

SUBJECT_FIRST_ROWS_SQL = f"""
SELECT subject,
       {", ".join(f"CASE WHEN {_missing_sql(c)} THEN NULL ELSE {c} END AS {c}" for c in ("project", "condition", "age", "sex", "treatment", "response"))},
       file_name, line_no
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY subject ORDER BY file_name COLLATE "C", line_no) AS rn
      FROM count_sheet WHERE NOT {_missing_sql('subject')})
WHERE rn = 1
"""

FILE_MANIFEST_RECONCILIATION_SQL = """
WITH received AS (
    SELECT file_name, COUNT(DISTINCT line_no) AS n_lines, COUNT(*) AS n_rows FROM count_sheet GROUP BY file_name
)
SELECT COALESCE(m.file_name, r.file_name) AS file_name, m.declared_rows,
       CAST(COALESCE(r.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(COALESCE(r.n_rows, 0) - COALESCE(r.n_lines, 0) AS BIGINT) AS n_repeats,
       CASE WHEN m.file_name IS NULL THEN 'unlisted'
            WHEN COALESCE(r.n_lines, 0) = 0 THEN 'empty'
            WHEN m.declared_rows IS NULL THEN 'undeclared'
            WHEN m.declared_rows <> COALESCE(r.n_lines, 0) THEN 'mismatch'
            ELSE 'ok' END AS status
FROM sheet_files m FULL OUTER JOIN received r ON r.file_name = m.file_name
"""

LATE_FILES_SQL = """
SELECT m.file_name, m.site_code, m.exported_at, m.received_at,
       (epoch_us(m.received_at) - epoch_us(m.exported_at)) / 3600000000.0 AS delay_hours,
       CAST(COALESCE(r.n_lines, 0) AS BIGINT) AS n_lines
FROM sheet_files m
LEFT JOIN (SELECT file_name, COUNT(DISTINCT line_no) AS n_lines FROM count_sheet GROUP BY file_name) r
  ON r.file_name = m.file_name
WHERE epoch_us(m.received_at) - epoch_us(m.exported_at) > 7 * 86400000000
"""

SHEET_LONG_COUNTS_SQL = (
    "WITH lines AS (SELECT DISTINCT * EXCLUDE (notes) FROM count_sheet)\n"
    + "\nUNION ALL\n".join(
        f"SELECT file_name, line_no, CASE WHEN {_missing_sql('sample')} THEN NULL ELSE sample END AS sample, "
        f"'{p}' AS population, CASE WHEN {_missing_sql(p)} THEN NULL ELSE {p} END AS raw_count, "
        f"CASE WHEN NOT {_missing_sql(p)} AND regexp_matches({p}, {_WHOLE_SQL}) "
        f"THEN TRY_CAST(regexp_extract({p}, '^(-?[0-9]+)', 1) AS BIGINT) END AS count FROM lines"
        for p in POPULATIONS
    )
)

RESENT_SAMPLE_CHANGES_SQL = f"""
WITH lines AS (SELECT DISTINCT * EXCLUDE (notes) FROM count_sheet WHERE NOT {_missing_sql('sample')}),
ends AS (
    SELECT sample,
           ARG_MIN(STRUCT_PACK({", ".join(POPULATIONS)}, file_name), STRUCT_PACK(file_name, line_no)) AS f,
           ARG_MAX(STRUCT_PACK({", ".join(POPULATIONS)}, file_name), STRUCT_PACK(file_name, line_no)) AS l
    FROM lines GROUP BY sample HAVING COUNT(*) > 1
)
""" + "\nUNION ALL\n".join(
    f"SELECT sample, '{p}' AS population, f.{p} AS first_count, l.{p} AS last_count, "
    f"f.file_name AS first_file, l.file_name AS last_file FROM ends WHERE f.{p} IS DISTINCT FROM l.{p}"
    for p in POPULATIONS
)


def _clean_sql(c: str) -> str:
    return f"CASE WHEN {_missing_sql(c)} THEN NULL ELSE {c} END"


SUBJECT_ROW_CONFLICTS_SQL = f"""
WITH lines AS (
    SELECT DISTINCT file_name, line_no, subject,
           {_clean_sql('project')} AS project, {_clean_sql('condition')} AS condition,
           COALESCE(CAST(CASE WHEN NOT {_missing_sql('age')} AND regexp_matches(age, {_WHOLE_SQL})
                         THEN TRY_CAST(regexp_extract(age, '^(-?[0-9]+)', 1) AS BIGINT) END AS VARCHAR),
                    {_clean_sql('age')}) AS age,
           {_clean_sql('sex')} AS sex, {_clean_sql('treatment')} AS treatment, {_clean_sql('response')} AS response
    FROM count_sheet WHERE NOT {_missing_sql('subject')}
), per AS (
    SELECT subject, COUNT(*) AS n_lines,
           COUNT(DISTINCT ROW(age)) AS d_age, COUNT(DISTINCT ROW(condition)) AS d_condition,
           COUNT(DISTINCT ROW(project)) AS d_project, COUNT(DISTINCT ROW(response)) AS d_response,
           COUNT(DISTINCT ROW(sex)) AS d_sex, COUNT(DISTINCT ROW(treatment)) AS d_treatment
    FROM lines GROUP BY subject
)
SELECT subject, n_lines,
       string_split(concat_ws(',',
           CASE WHEN d_age > 1 THEN 'age' END, CASE WHEN d_condition > 1 THEN 'condition' END,
           CASE WHEN d_project > 1 THEN 'project' END, CASE WHEN d_response > 1 THEN 'response' END,
           CASE WHEN d_sex > 1 THEN 'sex' END, CASE WHEN d_treatment > 1 THEN 'treatment' END), ',')
         AS conflicting_columns
FROM per
WHERE GREATEST(d_age, d_condition, d_project, d_response, d_sex, d_treatment) > 1
"""

_BAD_LINE_SQL = " OR ".join(
    [f"{_missing_sql(c)}" for c in MANDATORY_SHEET_COLUMNS]
    + [f"(NOT {_missing_sql('sex')} AND sex NOT IN ('M', 'F'))",
       f"(NOT {_missing_sql('response')} AND response NOT IN ('yes', 'no'))"]
    + [f"(NOT {_missing_sql(c)} AND NOT regexp_matches({c}, {_WHOLE_SQL}))" for c in ("age", "time_from_treatment_start", *POPULATIONS)]
    + [f"(NOT {_missing_sql(p)} AND regexp_matches({p}, {_WHOLE_SQL}) AND TRY_CAST(regexp_extract({p}, '^(-?[0-9]+)', 1) AS BIGINT) < 0)" for p in POPULATIONS]
)

SITE_QUALITY_REPORT_SQL = f"""
WITH lines AS (
    SELECT file_name, line_no, MAX(CASE WHEN {_BAD_LINE_SQL} THEN 1 ELSE 0 END) AS bad
    FROM count_sheet GROUP BY file_name, line_no
), per_file AS (
    SELECT file_name, COUNT(*) AS n_lines, SUM(bad) AS n_bad FROM lines GROUP BY file_name
)
SELECT m.site_code, COUNT(*) AS n_files,
       CAST(COUNT(*) FILTER (WHERE epoch_us(m.received_at) - epoch_us(m.exported_at) > 7 * 86400000000) AS BIGINT) AS n_late_files,
       CAST(COALESCE(SUM(f.n_lines), 0) AS BIGINT) AS n_lines,
       CAST(COALESCE(SUM(f.n_bad), 0) AS BIGINT) AS n_bad_lines,
       CASE WHEN COALESCE(SUM(f.n_lines), 0) > 0 THEN SUM(f.n_bad) / SUM(f.n_lines) END AS bad_share
FROM sheet_files m LEFT JOIN per_file f ON f.file_name = m.file_name
GROUP BY m.site_code
"""
