"""Streaming counts of received files and lines per site and export day.

File arrivals come as a stream of manifest rows in order of received_at,
then file_name.  A file is late when its exported_at is below the watermark
at its arrival: the largest exported_at among files that arrived earlier,
minus an allowed delay (3 days by default).  Late files are not counted and
go to a side output.

The rule is evaluated per file, including between files of one micro-batch,
which Spark's own watermark (advanced once per batch, dropping rows at or
below it) cannot express.  So each micro-batch is handled in `foreachBatch`:
the batch's files are ordered by arrival and a running maximum of exported_at
(over earlier batches and the earlier files of the batch) gives each file's
watermark.  Per-file records are logged as a committed version keyed by the
batch id, so a replayed batch replaces its own record; the final counts are
an aggregation over the log, and the lines of counted files are counted from
the sheet table (distinct (file_name, line_no)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cytocohort.sources import fs

RECORD_SCHEMA = (
    "file_name string, site_code string, exported_at timestamp, received_at timestamp, "
    "batch_id bigint, late boolean"
)


def _records(spark: SparkSession, state_root: str, before: int | None = None) -> DataFrame:
    paths = []
    for name in fs.list_names(spark, f"{state_root}/files"):
        if before is not None and int(name) >= before:
            continue
        version = fs.latest_committed(spark, f"{state_root}/files/{name}")
        if version is not None:
            paths.append(f"{version}/files.parquet")
    if not paths:
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(*paths)


def apply_arrivals(
    spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str, allowed_delay_days: int
) -> None:
    """Decide lateness for one micro-batch of arriving files and log it."""
    earlier = _records(spark, state_root, before=batch_id).agg(F.max("exported_at").alias("_prev"))
    order = Window.orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = batch.select("file_name", "site_code", "exported_at", "received_at").dropDuplicates(["file_name"])
    files = files.withColumn("_seen", F.max("exported_at").over(order))
    # `earlier` is one row: the largest exported_at logged by earlier batches.
    files = files.withColumn("_k", F.lit(1)).join(earlier.withColumn("_k", F.lit(1)), "_k", "left")
    high = F.greatest(F.col("_seen"), F.col("_prev"))
    watermark = high - F.expr(f"INTERVAL {int(allowed_delay_days)} DAYS")
    late = F.coalesce(F.col("exported_at") < watermark, F.lit(False))
    record = files.select(
        "file_name", "site_code", "exported_at", "received_at", F.lit(batch_id).cast("long").alias("batch_id"), late.alias("late")
    )
    entry = f"{state_root}/files/{batch_id:012d}/{fs.new_version_name()}"
    record.write.parquet(f"{entry}/files.parquet")
    record.where("late").drop("batch_id", "late").write.parquet(f"{entry}/late.parquet")
    fs.commit(spark, entry)


def track_arrivals(
    spark: SparkSession, files: DataFrame, state_root: str, checkpoint: str, allowed_delay_days: int = 3
) -> StreamingQuery:
    """Run the arrival tracking over every file available now."""
    query = (
        files.writeStream.foreachBatch(
            lambda df, batch_id: apply_arrivals(spark, df, batch_id, state_root, allowed_delay_days)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def late_arrivals(spark: SparkSession, state_root: str) -> DataFrame:
    """The side output: files set aside as late (one entry per batch)."""
    paths = []
    for name in fs.list_names(spark, f"{state_root}/files"):
        version = fs.latest_committed(spark, f"{state_root}/files/{name}")
        if version is not None:
            paths.append(f"{version}/late.parquet")
    schema = "file_name string, site_code string, exported_at timestamp, received_at timestamp"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def arrival_counts(spark: SparkSession, state_root: str, sheet: DataFrame) -> DataFrame:
    """Final counts per (site, export day in UTC) of the counted (on-time) files."""
    counted = _records(spark, state_root).where(~F.col("late")).dropDuplicates(["file_name"])
    lines = sheet.select("file_name", "line_no").distinct().groupBy("file_name").agg(F.count(F.lit(1)).alias("_lines"))
    per_file = counted.join(lines, "file_name", "left").withColumn("export_day", F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).cast("int")))
    return per_file.groupBy("site_code", "export_day").agg(
        F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("n_lines")
    )
