"""Result sinks and their read-back.

Results are written as one committed version folder per run, so a rerun
replaces what readers see without deleting earlier output, and a run that
fails midway is never visible.  Tables are CSV with a header, globally
ordered by their stated keys (part files in order); the summary is one JSON
document with NULL fields kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytocohort.sources import fs


def write_result_csv(
    df: DataFrame, path: str, order_by: Sequence[str | Column], per_group: bool = False
) -> None:
    """Write df as CSV with a header, ordered by the keys (NULLs last).

    A large table is range-partitioned and sorted, so its part files are in
    order.  A table of one row per group (`per_group`: populations, arms,
    projects...) has as many rows as groups, so it is sorted in a single
    partition, which saves the sampling pass of a range partitioning.
    """
    keys = [F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in order_by]
    ordered = df.coalesce(1).sortWithinPartitions(*keys) if per_group else df.orderBy(*keys)
    ordered.write.option("header", True).csv(path)


def write_summary_json(df: DataFrame, path: str) -> None:
    """Write a one-row nested summary as a single JSON document; NULL fields
    are written as null rather than omitted."""
    df.coalesce(1).write.option("ignoreNullFields", False).json(path)


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written result table; an absent table gives an empty one."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("header", True).csv(path)


def read_summary_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)
