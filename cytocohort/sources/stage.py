"""Staging of intermediate results in the shared working folder.

Rank statistics read one intermediate table (a value histogram, its ranks)
from several branches of a plan.  Left lazy, every branch would recompute
the whole pipeline below it.  Staging writes the intermediate once as
Parquet below the session's checkpoint folder and reads it back: later
branches scan the written table, lineage is cut (a lost executor does not
trigger recomputation of the pipeline), and the planner sees the table's
real size when it decides whether a join side is small enough to broadcast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cytocohort.session import work_path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Compute df once into a new folder of the working area; return a
    DataFrame reading it."""
    spark = df.sparkSession
    path = work_path(spark, "stage", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
