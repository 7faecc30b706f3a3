"""Declared schemas, table names and fixed vocabularies of the study data.

Every table is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# The five measured cell populations, in panel order.  They are the count
# columns of a wide sheet and the values of cell_count.population.
POPULATIONS: tuple[str, ...] = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# Cell texts that mean "missing" in a received sheet (the default NA tokens of
# the pandas CSV reader).  Matching is exact and case-sensitive: "none" is a
# real treatment value, "None" is missing.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Allowed values of the constrained subject columns.
SEX_VALUES: tuple[str, ...] = ("M", "F")
RESPONSE_VALUES: tuple[str, ...] = ("yes", "no")

# Names of the stored tables, as files or folders under a store root.
PROJECT_TABLE = "study_project"
SUBJECT_TABLE = "study_subject"
SAMPLE_TABLE = "study_sample"
COUNT_TABLE = "cell_count"
SHEET_TABLE = "count_sheet"
MANIFEST_TABLE = "sheet_files"
PANEL_TABLE = "cell_panel"

PROJECT_SCHEMA = T.StructType([T.StructField("project_id", T.StringType())])

SUBJECT_SCHEMA = T.StructType(
    [
        T.StructField("subject_id", T.StringType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("sex", T.StringType()),
        T.StructField("treatment", T.StringType()),
        T.StructField("response", T.StringType()),
    ]
)

SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("subject_id", T.StringType()),
        T.StructField("sample_type", T.StringType()),
        T.StructField("time_from_treatment_start", T.LongType()),
    ]
)

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("population", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

STORE_SCHEMAS: dict[str, T.StructType] = {
    PROJECT_TABLE: PROJECT_SCHEMA,
    SUBJECT_TABLE: SUBJECT_SCHEMA,
    SAMPLE_TABLE: SAMPLE_SCHEMA,
    COUNT_TABLE: COUNT_SCHEMA,
}

SUBJECT_FIELDS: tuple[str, ...] = ("project", "condition", "age", "sex", "treatment", "response")


def sheet_columns(populations: Sequence[str]) -> tuple[str, ...]:
    """Study columns of a wide sheet line, in sheet order, for a panel of populations."""
    return (
        "project",
        "subject",
        "condition",
        "age",
        "sex",
        "treatment",
        "response",
        "sample",
        "sample_type",
        "time_from_treatment_start",
        *populations,
    )


SHEET_STUDY_COLUMNS = sheet_columns(POPULATIONS)
# Sheet columns that must hold whole numbers.
WHOLE_NUMBER_COLUMNS: tuple[str, ...] = ("age", "time_from_treatment_start", *POPULATIONS)
# Sheet columns a load requires to be present (response may be missing).
MANDATORY_SHEET_COLUMNS: tuple[str, ...] = tuple(c for c in SHEET_STUDY_COLUMNS if c != "response")

SHEET_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SHEET_STUDY_COLUMNS]
    + [T.StructField("notes", T.StringType())]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("population", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("lineage", T.StringType()),
        T.StructField("marker", T.StringType()),
        T.StructField("display_order", T.LongType()),
    ]
)

# Schema of the annotated long rows: one cell count with its sample, subject
# and project attributes.
LONG_ROW_COLUMNS: tuple[str, ...] = (
    "project",
    "subject",
    "condition",
    "age",
    "sex",
    "treatment",
    "response",
    "sample",
    "sample_type",
    "time_from_treatment_start",
    "population",
    "count",
)
