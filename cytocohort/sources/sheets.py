"""Received wide CSV sheets as sheet lines.

A site exports one CSV per batch: a header row, then one line per sample.
Columns bind by header name, in any order; every cell is read as text so
that validation sees exactly what was sent.  Each line is numbered within
its file, giving the (file_name, line_no) key of the sheet table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytocohort.operators.validate import require_columns
from cytocohort.schema import POPULATIONS, sheet_columns
from cytocohort.sources import fs
from cytocohort.sources.stage import stage


def first_existing(spark: SparkSession, candidates: Sequence[str]) -> str:
    """The first candidate path that exists; raises when none does."""
    for path in candidates:
        if fs.exists(spark, path):
            return path
    raise FileNotFoundError(f"no input sheet found; tried {list(candidates)}")


def read_wide_csv(
    spark: SparkSession, paths: Sequence[str], populations: Sequence[str] = POPULATIONS, line_breaks: bool = True
) -> DataFrame:
    """Sheet lines from CSV files (a folder or glob also works).

    Cells are strings bound by header name, extra columns are kept out,
    missing required columns raise with their sorted names.  line_no counts
    data lines from 1 within each file, in file order.  Files read
    together must order their columns alike; otherwise the read fails.

    A cell may hold line breaks only if line_breaks is set, and then one task reads a whole
    file.  Without it, a large file is read in many tasks.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("multiLine", line_breaks)
        .option("escape", '"')
        .csv(list(paths))
    )
    columns = sheet_columns(populations)
    require_columns(raw, columns)
    notes = F.col("notes") if "notes" in raw.columns else F.lit(None).cast("string")
    tagged = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        *[F.col(c) for c in columns],
        notes.alias("notes"),
    )
    # Row ids grow by one within a part of a file, so a line's number is its place in its part
    # plus the lines of all earlier parts.  Only one row per part is ever sorted.
    tagged = stage(tagged, "csv-lines")
    parts = tagged.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    numbered = tagged.join(parts, ["_path", "_block"]).withColumn("line_no", F.col("_before") + F.col("_row") - F.col("_first") + 1)
    return numbered.select("file_name", "line_no", *columns, "notes")
