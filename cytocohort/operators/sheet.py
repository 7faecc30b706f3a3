"""Received count sheets: cleaning, line rules and normalization.

A sheet line is identified by (file_name, line_no); a line delivered twice
is an identical copy.  Operators here are written to be insensitive to such
copies (first/last by file order, distinct counts, distinct output rows), so
most of them never need a separate de-duplication shuffle of the wide lines.

File order is (file_name, line_no): file names carry the export time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytocohort.functions import clean, is_missing, is_not_whole, whole_value
from cytocohort.operators.reshape import unpivot_counts
from cytocohort.schema import (
    POPULATIONS,
    RESPONSE_VALUES,
    SEX_VALUES,
    SUBJECT_FIELDS,
    sheet_columns,
)

LINE_KEY = ("file_name", "line_no")


def file_order() -> Column:
    """Sort key of a line in file order."""
    return F.struct(F.col("file_name"), F.col("line_no"))


def cleaned(sheet: DataFrame, populations: Sequence[str] = POPULATIONS) -> DataFrame:
    """Sheet lines with every study column cleaned (missing → NULL) and the
    whole-number columns parsed to longs (`<column>_value`, NULL when
    missing or not whole).  populations are the count columns of the sheet."""
    cols = [F.col("file_name"), F.col("line_no")]
    cols += [clean(c).alias(c) for c in sheet_columns(populations)]
    cols += [whole_value(clean(c)).alias(f"{c}_value") for c in ("age", "time_from_treatment_start", *populations)]
    return sheet.select(*cols)


def line_reasons(lines: DataFrame) -> Column:
    """Reasons a cleaned line breaks a line rule (subject rules excepted):
    missing_field, not_whole, negative_count.  Sorted and distinct."""
    required = ["project", "subject", "sample", "sample_type", "time_from_treatment_start", *POPULATIONS]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    not_whole = F.lit(False)
    for c in ("age", "time_from_treatment_start", *POPULATIONS):
        not_whole = not_whole | (F.col(c).isNotNull() & F.col(f"{c}_value").isNull())
    negative = F.lit(False)
    for c in POPULATIONS:
        negative = negative | F.coalesce(F.col(f"{c}_value") < 0, F.lit(False))
    return F.array_compact(
        F.array(
            F.when(missing, F.lit("missing_field")),
            F.when(negative, F.lit("negative_count")),
            F.when(not_whole, F.lit("not_whole")),
        )
    )


def subject_rule_ok() -> Column:
    """True when a subject's first line can form a subject row: project,
    condition, treatment and a whole age present, sex M or F, response yes,
    no or missing."""
    return (
        F.col("project").isNotNull()
        & F.col("condition").isNotNull()
        & F.col("treatment").isNotNull()
        & F.col("age_value").isNotNull()
        & F.coalesce(F.col("sex").isin(*SEX_VALUES), F.lit(False))
        & (F.col("response").isNull() | F.coalesce(F.col("response").isin(*RESPONSE_VALUES), F.lit(False)))
    )


def first_lines(lines: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """For each non-NULL key, the fields of its first line in file order
    (plus that line's file_name and line_no).  The place in file order comes
    first in the struct, so its minimum is the whole first line; partial
    aggregation makes a hot key cheap."""
    line = F.struct(*LINE_KEY, *fields)
    first = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(line).alias("_first"))
    return first.select(key, *[F.col(f"_first.{f}").alias(f) for f in fields], "_first.file_name", "_first.line_no")


def subject_first_lines(lines: DataFrame) -> DataFrame:
    """Subject code → attributes of its first line (cleaned) and age value."""
    return first_lines(lines, "subject", [*SUBJECT_FIELDS, "age_value"])


def repeated_codes(lines: DataFrame) -> DataFrame:
    """Sample codes on two or more distinct lines, with their line count."""
    per = lines.where(F.col("sample").isNotNull()).groupBy("sample").agg(
        F.count_distinct("file_name", "line_no").alias("n_lines")
    )
    return per.where(F.col("n_lines") > 1)


def line_verdicts(lines: DataFrame, subjects: DataFrame | None = None) -> DataFrame:
    """Per distinct line: sample, accepted and sorted reasons, adding
    repeated_sample and subject_rejected to the line rules.  subjects are
    the subjects' first lines, if they are already known."""
    base = lines.select(*LINE_KEY, "sample", "subject", line_reasons(lines).alias("_reasons")).dropDuplicates(
        list(LINE_KEY)
    )
    repeated = repeated_codes(lines).select("sample", F.lit(True).alias("_repeated"))
    subjects = subject_first_lines(lines) if subjects is None else subjects
    rejected = subjects.where(~subject_rule_ok()).select("subject", F.lit(True).alias("_rejected"))
    v = base.join(repeated, "sample", "left").join(rejected, "subject", "left")
    reasons = F.array_sort(
        F.array_distinct(
            F.concat(
                F.col("_reasons"),
                F.array_compact(
                    F.array(
                        F.when(F.col("_repeated"), F.lit("repeated_sample")),
                        F.when(F.col("_rejected"), F.lit("subject_rejected")),
                    )
                ),
            )
        )
    )
    v = v.withColumn("reasons", reasons)
    return v.select(*LINE_KEY, "sample", (F.size("reasons") == 0).alias("accepted"), "reasons", "subject")


def merge_rejections(lines: DataFrame) -> DataFrame:
    """Distinct lines that a merge into an empty store leaves out, with sorted reasons: those that break a line rule, and all
    lines of a subject whose first line breaks a subject rule."""
    rejected = subject_first_lines(lines).where(~subject_rule_ok()).select("subject", F.array(F.lit("subject_rejected")).alias("_subject"))
    each = lines.withColumn("_line", line_reasons(lines)).dropDuplicates(list(LINE_KEY)).join(rejected, "subject", "left")
    reasons = F.concat("_line", F.coalesce("_subject", F.array().cast("array<string>")))
    return each.select(*LINE_KEY, "sample", reasons.alias("reasons")).where(F.size("reasons") > 0)


def tables_from_lines(
    lines: DataFrame, subjects: DataFrame, projects: DataFrame, populations: Sequence[str] = POPULATIONS
) -> dict[str, DataFrame]:
    """Normalized tables from valid lines (one per sample code), their
    subjects' first-line attributes and a project list."""
    subject = subjects.select(
        F.col("subject").alias("subject_id"),
        F.col("project").alias("project_id"),
        "condition",
        F.col("age_value").alias("age"),
        "sex",
        "treatment",
        "response",
    )
    sample = lines.select(
        F.col("sample").alias("sample_id"),
        F.col("subject").alias("subject_id"),
        "sample_type",
        F.col("time_from_treatment_start_value").alias("time_from_treatment_start"),
    )
    wide = lines.select(F.col("sample").alias("sample_id"), *[F.col(f"{p}_value").alias(p) for p in populations])
    counts = unpivot_counts(wide, ["sample_id"], populations)
    return {"project": projects, "subject": subject, "sample": sample, "cell_count": counts}


def missing_cells(sheet: DataFrame, columns) -> Column:
    """Array of (column, raw_value) structs for the missing cells of a line."""
    return F.array_compact(
        F.array(
            *[
                F.when(is_missing(c), F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")))
                for c in columns
            ]
        )
    )


def domain_cells(sheet: DataFrame) -> Column:
    """Array of (column, raw_value) for present cells outside their domain:
    sex not M/F, response not yes/no, whole counts below 0."""
    checks = [
        F.when(~is_missing("sex") & ~F.col("sex").isin(*SEX_VALUES), F.struct(F.lit("sex").alias("column"), F.col("sex").alias("raw_value"))),
        F.when(
            ~is_missing("response") & ~F.col("response").isin(*RESPONSE_VALUES),
            F.struct(F.lit("response").alias("column"), F.col("response").alias("raw_value")),
        ),
    ]
    for p in POPULATIONS:
        value = whole_value(clean(p))
        checks.append(F.when(F.coalesce(value < 0, F.lit(False)), F.struct(F.lit(p).alias("column"), F.col(p).alias("raw_value"))))
    return F.array_compact(F.array(*checks))


def type_cells(sheet: DataFrame) -> Column:
    """Array of (column, raw_value) for present cells that are not whole."""
    return F.array_compact(
        F.array(
            *[
                F.when(is_not_whole(c), F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")))
                for c in ("age", "time_from_treatment_start", *POPULATIONS)
            ]
        )
    )

