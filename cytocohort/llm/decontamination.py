"""Find benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words (a short item is one window).  A document
can hold a window only if it holds each of the window's two-word shingles, so one shingle is enough to find
it: the one that is rarest in the documents.  Joining document shingles with those rarest ones
leaves few candidates.  A candidate must fit between the text's first and last
word, and its words must equal the window's.

The windows are broadcast in blocks of a fixed number of rows, so their size is bounded for any benchmark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytocohort.sources.stage import stage

WINDOW_WORDS = 13
#: Letters and digits of ASCII and all other characters; case is folded word by word.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Windows broadcast at once: about 15 MB.
BLOCK_WINDOWS = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Words of a text as written; a null text has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def folded(word: Column) -> Column:
    """A word with A-Z in lower case and all other characters as they are."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def _shingle(size: int, at: Column, array: str) -> Column:
    """Hash of the `size` words from position `at` (0 is first); past the end, of fewer.
    All letters are in lower case here, which costs less than `folded` and at most adds candidates."""
    return F.xxhash64(*[F.lower(F.get(F.col(array), at + k)) for k in range(size)])


def item_windows(items: DataFrame, size: int = WINDOW_WORDS, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows of all items: window (its folded words) and item."""
    cut = items.select(F.col(item_id).alias("item"), F.transform(words(F.col(text)), folded).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    return cut.select("item", "all", F.explode(starts).alias("start")).select(F.slice("all", F.col("start"), F.lit(size)).alias("window"), "item").distinct()


def _shingles_of(documents: DataFrame, size: int) -> DataFrame:
    """One row for each word, with the shingle from there on, and a closing row without shingle for each document."""
    exploded = documents.select("id", "version", "words", F.posexplode("words").alias("at", "word"))
    return exploded.withColumn("shingle", F.when(F.col("at") < F.size("words") - 1, _shingle(size, F.col("at"), "words")))


def _matches(documents: DataFrame, windows: DataFrame, size: int, window_words: int) -> DataFrame:
    """Where the windows (all of at least `size` words) occur: id, version, start, end, window_id, n_words.
    The closing row of each document stays, with a null window_id, so that one scan also counts words."""
    each = windows.select("window_id", "window", F.posexplode(F.slice("window", F.lit(1), F.size("window") - size + 1)).alias("offset", "word"))
    each = stage(each.select("window_id", "window", "offset", _shingle(size, F.col("offset"), "window").alias("shingle")), "benchmark-shingles")
    wanted = each.select("shingle").distinct()
    counted = _shingles_of(documents, size).select("shingle").join(F.broadcast(wanted), "shingle").groupBy("shingle").count()
    rarity = Window.partitionBy("window_id").orderBy("count", "offset")
    # A window with a shingle that no document holds occurs nowhere: the inner join drops the shingle, so count 0 is put back.
    ranked = each.join(counted, "shingle", "left").withColumn("count", F.coalesce("count", F.lit(0))).withColumn("rank", F.row_number().over(rarity))
    rarest = stage(ranked.where("rank = 1 AND count > 0").select("shingle", "window_id", "window", "offset"), "rarest-shingles")
    start = F.col("at") - F.col("offset")
    length = F.size("window")
    n_words = F.size("words") - 1
    fits = (start >= 0) & (start + length <= n_words)
    # Word by word, not with a lambda over the array: that keeps the explosion, the join and this
    # check in one generated loop, which never copies a text's word array for each of its words.
    same = [(length <= k) | (folded(F.get("words", start + k)) == F.get("window", F.lit(k))) for k in range(window_words)]
    found = _shingles_of(documents, size).alias("d").join(F.broadcast(rarest.alias("r")), reduce(Column.__and__, same, (F.col("d.shingle") == F.col("r.shingle")) & fits), "left")
    found = found.where(F.col("window_id").isNotNull() | (F.col("at") == n_words))
    return found.select("id", "version", start.alias("start"), (start + length).alias("end"), "window_id", n_words.cast("long").alias("n_words"))


def find_items(documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Benchmark words and items of every document: id, n_words, n_hit, items (sorted as strings).

    A word inside any occurrence of a window is hit.  Null texts have no words; items without words or with a
    null id are never reported.  Rows of equal id and text share their result; each gives a row.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), F.concat(words(F.col(text)), F.array(F.lit(None).cast("string"))).alias("words"))
    owned = stage(item_windows(items.where(F.col(item_id).isNotNull()), size, item_id, text).withColumn("window_id", F.xxhash64("window")), "benchmark-windows")
    windows = owned.select("window_id", "window", F.size("window").alias("n")).distinct()
    single, n = windows.where("n = 1").isEmpty(), windows.count()
    blocks = max(1, -(-n // BLOCK_WINDOWS))
    parts = []
    for block in range(blocks):
        inside = windows.where(F.pmod("window_id", F.lit(blocks)) == block) if blocks > 1 else windows
        parts.append(_matches(docs, inside.where("n > 1"), 2, size))
        if not single:
            parts.append(_matches(docs, inside.where("n = 1"), 1, 1))
    # Closing rows count the words; those of the first scan are enough.
    parts = [parts[0], *[p.where("window_id IS NOT NULL") for p in parts[1:]]]
    all_rows = stage(reduce(DataFrame.unionByName, parts), "benchmark-matches")
    found = all_rows.where("window_id IS NOT NULL").drop("n_words").distinct()
    key = ["id", "version"]
    covered = F.max("end").over(Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.col("end") - F.greatest(F.col("start"), F.coalesce(covered, F.lit(0))), F.lit(0))
    hits = found.select(*key, "start", "end").distinct().withColumn("fresh", fresh).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    named = found.select(*key, "window_id").distinct().join(owned.select("window_id", F.col("item").cast("string").alias("item")), "window_id")
    named = named.groupBy(*key).agg(F.array_sort(F.collect_set("item")).alias("items"))
    counted = all_rows.where("window_id IS NULL").select("id", "version", "n_words")
    for side in (hits, named):
        side = side.withColumnsRenamed({"id": "_id", "version": "_version"})
        counted = counted.join(side, F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left").drop("_id", "_version")
    return counted.select("id", "version", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """At least a twentieth of the words are benchmark words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that are not contaminated, with their columns."""
    bad = find_items(documents, items).where(is_contaminated()).select(F.col("id").alias("_id"), F.col("version").alias("_version")).distinct()
    return documents.join(bad, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left_anti")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items in every document, and whether it is contaminated."""
    found = find_items(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )
