"""Integrity check of a stored study against its declared rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.operators.validate import check_references, check_unique, key_text, row_breaches, union_all
from cytocohort.schema import (
    COUNT_TABLE,
    POPULATIONS,
    PROJECT_TABLE,
    RESPONSE_VALUES,
    SAMPLE_TABLE,
    SEX_VALUES,
    STORE_SCHEMAS,
    SUBJECT_TABLE,
)
from cytocohort.sources.store import StudyTables, read_store

KEYS = {
    PROJECT_TABLE: ["project_id"],
    SUBJECT_TABLE: ["subject_id"],
    SAMPLE_TABLE: ["sample_id"],
    COUNT_TABLE: ["sample_id", "population"],
}


def integrity_breaches(tables: StudyTables) -> DataFrame:
    """Every breach of keys, not-null rules, domains and references."""
    frames = []
    domains = {
        SUBJECT_TABLE: {
            "sex": F.col("sex").isin(*SEX_VALUES),
            "response": F.col("response").isNull() | F.col("response").isin(*RESPONSE_VALUES),
        },
        COUNT_TABLE: {
            "population": F.col("population").isin(*POPULATIONS),
            "count": F.col("count") >= 0,
        },
    }
    for name, df in tables.as_dict().items():
        cols = [f.name for f in STORE_SCHEMAS[name].fields]
        not_null = [c for c in cols if not (name == SUBJECT_TABLE and c == "response")]
        frames.append(row_breaches(df, name, key_text(KEYS[name]), not_null, domains.get(name)))
        column = KEYS[name][0] if len(KEYS[name]) == 1 else "sample_id|population"
        frames.append(check_unique(df, name, KEYS[name], column))
    frames.append(check_references(tables.subject, tables.project, SUBJECT_TABLE, "project_id", KEYS[SUBJECT_TABLE]))
    frames.append(check_references(tables.sample, tables.subject, SAMPLE_TABLE, "subject_id", KEYS[SAMPLE_TABLE]))
    frames.append(check_references(tables.cell_count, tables.sample, COUNT_TABLE, "sample_id", KEYS[COUNT_TABLE]))
    return union_all(frames).distinct()


def store_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of the stored tables' declared rules, one row each."""
    return integrity_breaches(read_store(spark, root))
