"""Mix document sources to target weights by hash thresholds.

Every document has a fixed pseudo-random hash.  To take a given number of words from a source, one
takes its documents below a hash threshold.  The threshold is found without sorting
documents: a histogram sums words by source and the leading hash bits, the budget ends in one
bucket, and only that bucket is summed again by its next bits, down to a single hash.  Budgets above a source's
size take whole copies first.  Larger budgets keep what smaller ones took, because thresholds are nested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytocohort.sources.stage import stage

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Bits of the hash that each histogram splits by; together they are the 63 bits of a hash.
LEVELS = (15, 16, 16, 16)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def mixing_hash(*columns: Column) -> Column:
    """A hash from 0 to 2**63 - 1."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << 63) - 1))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Word target of every source, so that the targets sum to the size of all.

    sizes: source, source_size.  Sources in code-point order, null last, take the weights in turn.  No
    target exceeds `most` times its source's size; others share the excess by weight.  Adds target.
    One row for each source passes through one task.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their caps in the order of cap / weight.  The common words per weight are the
    # largest value of (size left) / (weight left) along that order.
    before = every.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / weight_left).withColumn("level", F.max("level").over(every))
    return rows.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def hash_thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Copies of each source and the hash up to which documents get one more.

    rows: source, size, hash.  Adds copies and threshold to targets: a document is taken
    copies times, and once more if its hash is below threshold.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(ratio)
    bounds = targets.withColumn("copies", copies).withColumn("left", F.when(ratio > 0, F.col("target") - F.col("copies") * F.col("source_size")).otherwise(0.0)).withColumn("prefix", F.lit(0).cast("long"))
    kept = bounds.columns
    shift = sum(LEVELS)
    for bits in LEVELS:
        bounds = stage(bounds, "mix-bounds")
        inside = F.shiftright("hash", shift) == F.col("b.prefix") if shift < 63 else F.lit(True)
        shift -= bits
        boundary = rows.alias("r").join(bounds.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")) & inside)
        histogram = boundary.groupBy("b.source", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        order = Window.partitionBy("source").orderBy("bucket")
        summed = histogram.withColumn("below", F.sum("words").over(order) - F.col("words")).withColumn("next", F.lead("bucket").over(order))
        left = bounds.select(F.col("source").alias("_source"), "left")
        # The bucket in which the budget ends; a budget that covers all ends behind the last one.
        ends = summed.join(left, F.col("source").eqNullSafe(F.col("_source"))).where(
            (F.col("below") <= F.col("left")) & ((F.col("below") + F.col("words") > F.col("left")) | F.col("next").isNull())
        ).groupBy("source").agg(F.min_by(F.struct("bucket", "below", "words"), "bucket").alias("end"))
        joined = bounds.alias("b").join(ends.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source")), "left")
        bounds = joined.select(
            *[F.col(f"b.{c}") for c in kept if c not in ("left", "prefix")],
            (F.col("left") - F.coalesce("end.below", F.lit(0))).alias("left"), F.coalesce("end.bucket", F.lit(0)).alias("prefix"), F.coalesce("end.words", F.lit(0)).alias("words"),
        )
    # One hash is left.  Its documents are taken if that comes nearer to the budget.
    last = (F.col("words") > 0) & (2 * F.col("left") >= F.col("words"))
    return stage(bounds.select("source", "source_size", "target", "copies", (F.col("prefix") + last.cast("long")).alias("threshold")), "mix-thresholds")


def plan_mix(df: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text", weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> tuple[DataFrame, DataFrame]:
    """Word count and hash of every document, and the thresholds of every source.

    Equal rows share a hash and are taken or left together.  A null source is a source of its own.
    """
    rows = stage(df.select(F.col(id_column).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), mixing_hash(F.col(id_column), F.col(text)).alias("hash")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return rows, hash_thresholds(rows, source_targets(sizes, weights, most))


def copies_of(hashed: Column) -> Column:
    """How often the mix takes a document, on rows joined with their source's thresholds."""
    return F.col("t.copies") + (hashed < F.col("t.threshold")).cast("long")


def mix_documents(df: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text", weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """The documents that the mix takes, with their columns and n_copies, the times each is read."""
    _, thresholds = plan_mix(df, id_column, source, text, weights, most)
    kept = df.select([c for c in df.columns if c.lower() != "n_copies"])
    rows = df.select(F.struct(*kept.columns).alias("row"), F.col(source).alias("_source"), mixing_hash(F.col(id_column), F.col(text)).alias("_hash"))
    mixed = rows.join(thresholds.alias("t"), F.col("_source").eqNullSafe(F.col("t.source"))).select("row", copies_of(F.col("_hash")).alias("n_copies"))
    return mixed.where(F.col("n_copies") > 0).select("row.*", "n_copies")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them."""
    rows, thresholds = plan_mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    mixed = rows.alias("r").join(thresholds.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * copies_of(F.col("hash"))).alias("taken"))
