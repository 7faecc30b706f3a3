"""Sample totals and population shares.

A share is a count divided by its sample's total over all populations.  The
total is a window sum partitioned by sample: it needs one shuffle on the
sample key (none when the input is already partitioned that way, e.g. right
after a sort-merge join on the sample) and only one scan, unlike a grouped
total joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytocohort.functions import percent_of_total


def sample_totals(counts: DataFrame, key: str = "sample_id", value: str = "count") -> DataFrame:
    """One row per sample key: the sum of its counts as a long."""
    return counts.groupBy(key).agg(F.sum(F.col(value)).cast("long").alias("total_count"))


def attach_totals(
    counts: DataFrame, key: str = "sample_id", value: str = "count", name: str = "total_count"
) -> DataFrame:
    """Add each row's sample total (sum of the value over all rows of its key)."""
    return counts.withColumn(name, F.sum(F.col(value)).over(Window.partitionBy(key)).cast("long"))


def with_shares(
    counts: DataFrame,
    key: str = "sample_id",
    value: str = "count",
    total: str = "total_count",
    name: str = "percentage",
) -> DataFrame:
    """Add the sample total and the share in percent (NULL for a zero total)."""
    return attach_totals(counts, key, value, total).withColumn(name, percent_of_total(value, total))
