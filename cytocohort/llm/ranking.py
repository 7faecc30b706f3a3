"""Best rows of each group, also when one group holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group is first cut into so many parts, which are ranked on their own.
PARTS = 256


def top_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank: str) -> DataFrame:
    """The first k rows of every group by `order`, with their rank from 1.

    Each part of a group gives its own first k rows, and the first k of those are the
    group's; so no task sorts a whole large group.
    """
    rows = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)))
    for partition in ([*keys, "_part"], list(keys)):
        rows = rows.withColumn(rank, F.row_number().over(Window.partitionBy(*partition).orderBy(*order))).where(F.col(rank) <= k)
    return rows.drop("_part")
