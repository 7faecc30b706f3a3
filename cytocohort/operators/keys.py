"""Null-safe joins on group keys.

Group statistics are joined back to their rows on the group columns.  A
group key may be NULL (e.g. an unknown response forms its own group), and a
plain equality join would drop such rows, so the joins compare with `<=>`,
which the planner still executes as an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytocohort.sources.stage import stage

#: Largest table of groups that is sent to all tasks, in rows of a few numbers: about 16 MB.
SENT_GROUPS = 1 << 17


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner", size: Column | None = None) -> DataFrame:
    """Join rows with a table of one row per group, without moving the rows if the table is small.

    A few groups may hold all rows, so a shuffle on the keys would end in a few tasks.  The groups are computed and
    counted first (`size` is what a row counts, by default 1).  Only a table of many groups is joined by a shuffle.
    """
    groups = stage(groups, "groups")
    rows_sent = groups.agg(F.sum(F.lit(1) if size is None else size)).first()[0] or 0
    return join_on(rows, F.broadcast(groups) if rows_sent <= SENT_GROUPS else groups, keys, how)


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys with NULL equal to NULL; the key columns appear once."""
    keys = list(keys)
    if not keys:
        return _join_constant(left, right, how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_rk_{k}" for k in keys])


def _join_constant(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    one_left = left.withColumn("_one", F.lit(1))
    one_right = right.withColumn("_one", F.lit(1))
    return one_left.join(one_right, "_one", how).drop("_one")
