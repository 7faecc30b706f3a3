"""The normalized study store: four Parquet tables under one root folder.

A root is either a flat folder holding `study_project.parquet`,
`study_subject.parquet`, `study_sample.parquet` and `cell_count.parquet`, or a
folder of write-once versions `v<time>-<id>/` written by `write_store`.  A
version becomes visible only when its commit marker exists, after all four
tables are written, so readers never see half of a load and a failed load
leaves the previous version in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cytocohort.schema import (
    COUNT_TABLE,
    PROJECT_TABLE,
    SAMPLE_TABLE,
    STORE_SCHEMAS,
    SUBJECT_TABLE,
)
from cytocohort.sources import fs


class StoreNotFoundError(FileNotFoundError):
    """The study tables were never written at the given root."""


@dataclass(frozen=True)
class StudyTables:
    """The four normalized study tables."""

    project: DataFrame
    subject: DataFrame
    sample: DataFrame
    cell_count: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            PROJECT_TABLE: self.project,
            SUBJECT_TABLE: self.subject,
            SAMPLE_TABLE: self.sample,
            COUNT_TABLE: self.cell_count,
        }


def store_location(spark: SparkSession, root: str) -> str:
    """Folder of the current tables: the newest committed version, or root."""
    return fs.latest_committed(spark, root.rstrip("/")) or root.rstrip("/")


def table_path(spark: SparkSession, root: str, name: str) -> str:
    return f"{store_location(spark, root)}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (or as stored, for tables
    outside the study store); fails clearly when it was never written."""
    path = table_path(spark, root, name)
    if not fs.exists(spark, path):
        raise StoreNotFoundError(f"table {name!r} not found under {root!r}: load the study first")
    reader = spark.read
    if name in STORE_SCHEMAS:
        reader = reader.schema(STORE_SCHEMAS[name])
    return reader.parquet(path)


def read_store(spark: SparkSession, root: str) -> StudyTables:
    """The four study tables, each read with its declared schema."""
    return StudyTables(
        project=read_table(spark, root, PROJECT_TABLE),
        subject=read_table(spark, root, SUBJECT_TABLE),
        sample=read_table(spark, root, SAMPLE_TABLE),
        cell_count=read_table(spark, root, COUNT_TABLE),
    )


# Sort keys applied within each written file, so Parquet min/max statistics
# can skip row groups on key lookups.
_SORT_KEYS = {
    PROJECT_TABLE: ["project_id"],
    SUBJECT_TABLE: ["subject_id"],
    SAMPLE_TABLE: ["sample_id"],
    COUNT_TABLE: ["sample_id", "population"],
}


def write_tables(spark: SparkSession, tables: StudyTables, root: str, extra: dict[str, DataFrame] | None = None) -> str:
    """Write the four tables (and any extra tables) as a new version that readers do not see yet; returns its path."""
    version = f"{root.rstrip('/')}/{fs.new_version_name()}"
    for name, df in tables.as_dict().items():
        cols = [f.name for f in STORE_SCHEMAS[name].fields]
        df.select(*cols).sortWithinPartitions(*_SORT_KEYS[name]).write.parquet(f"{version}/{name}.parquet")
    for name, df in (extra or {}).items():
        df.write.parquet(f"{version}/{name}.parquet")
    return version


def write_store(
    spark: SparkSession, tables: StudyTables, root: str, extra: dict[str, DataFrame] | None = None
) -> str:
    """Write the four tables (and any extra tables of the same version) as a
    new committed version; returns its path."""
    version = write_tables(spark, tables, root, extra)
    fs.commit(spark, version)
    return version
