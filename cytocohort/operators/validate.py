"""Data-quality rules that return their breaches as rows.

Plain Parquet tables enforce no constraints, so keys, not-null rules,
domains and references are checked by jobs that return one row per breach:
(table, column, rule, key).  Not-null and domain rules of one table run in a
single pass (an array of candidate breaches per row, exploded); uniqueness is
a grouped count; references are anti-joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ("table", "column", "rule", "key")


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Raise ValueError naming (sorted) the required columns df lacks."""
    missing = sorted(set(required).difference(df.columns))
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def key_text(keys: Sequence[str]) -> Column:
    """A row's key as text; composite keys joined with '|'."""
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def row_breaches(
    df: DataFrame,
    table: str,
    key: Column,
    not_null: Sequence[str] = (),
    domains: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per (row, column, rule) breach of the not-null and domain
    rules.  A domain rule is a predicate that must not be false; a NULL
    result passes (NULLs are the not-null rule's business)."""
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column"), F.lit("not_null").alias("rule"))) for c in not_null]
    for column, ok in (domains or {}).items():
        checks.append(F.when(~F.coalesce(ok, F.lit(True)), F.struct(F.lit(column).alias("column"), F.lit("domain").alias("rule"))))
    if not checks:
        return empty_violations(df)
    found = df.select(key.alias("key"), F.explode(F.array_compact(F.array(*checks))).alias("b"))
    return found.select(F.lit(table).alias("table"), "b.column", "b.rule", "key")


def check_unique(df: DataFrame, table: str, keys: Sequence[str], column: str | None = None) -> DataFrame:
    """Keys held by two or more rows (NULL key parts included as values)."""
    keys = list(keys)
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1)
    name = column if column is not None else ",".join(keys)
    return repeated.select(
        F.lit(table).alias("table"), F.lit(name).alias("column"), F.lit("unique").alias("rule"), key_text(keys).alias("key")
    )


def check_references(
    child: DataFrame, parent: DataFrame, table: str, column: str, keys: Sequence[str], parent_column: str | None = None
) -> DataFrame:
    """Child rows (named by their own keys) whose non-NULL foreign key has no parent row."""
    parent_column = parent_column or column
    parents = parent.select(F.col(parent_column).alias(column))
    orphans = child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return orphans.select(
        F.lit(table).alias("table"), F.lit(column).alias("column"), F.lit("reference").alias("rule"), key_text(list(keys)).alias("key")
    )


def empty_violations(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "table string, column string, rule string, key string")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
