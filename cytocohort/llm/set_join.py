"""Near-duplicate documents: an exact Jaccard join of word shingle sets.

Two sets can only reach the wanted similarity if they share one of their first shingles in a common order.  Frequent
shingles come last in that order, so boilerplate finds no partners.  The first shingles
form an index: a list of (size, position, document) for each shingle.

Similar sets have similar answers, and the join uses that instead of comparing all pairs of a list:

1. Equal sets are one set, so a list holds only different ones.  A list of one set is dropped.
2. Each list compares all its sets with one pivot, and linked sets become one component.  A second round with
   other pivots joins most of what is left of large groups.  A list within one component is done.
3. Only pairs of a list that still lie in different components are left.  Blocks of similar size, the positions of
   the first shared shingle and small sketches skip those that cannot reach the similarity; the others are compared
   exactly.

So no link that could join two components is lost, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.llm.components import components
from cytocohort.llm.words import mix, pieces, split_words
from cytocohort.sources.stage import stage

SHINGLE_WORDS = 5
#: Similarity as a fraction, so that the comparison is exact.
SIMILARITY = (75, 100)
#: Entries of the broadcast table of frequent shingles: 2 MB.
FREQUENT_SHINGLES = 1 << 17
TOKEN_BITS = 48
#: Bytes of text whose shingles a task holds at once.
SET_BYTES = 1 << 20
#: Pairs whose ids are broadcast to find their texts, at most about 64 MB; the ids of more pairs are shuffled.
BROADCAST_PAIRS = 1 << 20
#: 64-bit numbers in the sketch of a set.  A set of more than 32 shingles for each of them also has a wide sketch.
SKETCH_WORDS = 8
_TOKEN = np.uint64((1 << TOKEN_BITS) - 1)


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, as text number and 48-bit hash, in that order.
    A text of fewer words has its whole word sequence as its only shingle.  At most 65,536 texts."""
    words = split_words(column)
    counts = words.counts()
    full = max(len(words.key) - size + 1, 0)
    hashed = np.zeros(full, dtype=np.uint64)
    for k in range(size):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + words.key[k : k + full]
    whole = words.text[:full] == words.text[size - 1 :][:full]
    text, token = words.text[:full][whole], mix(hashed[whole])
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = np.cumsum(counts) - counts
    few = np.zeros(len(short), dtype=np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        few[has] = few[has] * np.uint64(0xD6E8FEB86659FD93) + words.key[first[short[has]] + k]
    both = np.concatenate([text, short]).astype(np.uint64) << np.uint64(TOKEN_BITS)
    both |= np.concatenate([token, mix(few + counts[short].astype(np.uint64))]) >> np.uint64(64 - TOKEN_BITS)
    both.sort()
    both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
    return (both >> np.uint64(TOKEN_BITS)).astype(np.int64), both & _TOKEN


def _frequent_shingles(documents: DataFrame, limit: int = FREQUENT_SHINGLES) -> np.ndarray:
    """The most frequent shingles, rarest first.  Tasks report what repeats within about a million
    shingles; any table gives right results, a good one keeps the index lists short."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            token, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(token[n > 3].astype(np.int64)), pa.array(n[n > 3].astype(np.int64))], names=["token", "n"])

        for piece in pieces(batches, "text", SET_BYTES):
            held.append(shingle_sets(piece.column("text"))[1])
            if sum(map(len, held)) > 1 << 20:
                yield flush()
        if held:
            yield flush()

    top = documents.select("text").mapInArrow(report, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").limit(limit)
    return np.array([r["token"] for r in top.collect()], dtype=np.uint64)[::-1]


def _least_overlap(n: np.ndarray) -> np.ndarray:
    """Fewest common shingles of a set of n with any similar set."""
    part, whole = SIMILARITY
    return -(-n * part // whole)


def _fingerprint(text: np.ndarray, token: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """A hash of each text's whole set."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=rows))])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(token + np.uint64(seed << 50)), dtype=np.uint64)])
    return (sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprints and sketches of every document's set.  A bit of a sketch tells whether an odd number of
    shingles fall on it, so two sketches differ in no more bits than their sets differ in shingles.  The wide sketch of a
    large set has at least two bits for each shingle, the short one is the same folded."""
    for piece in pieces(batches, "text", SET_BYTES):
        text, token = shingle_sets(piece.column("text"))
        n = np.bincount(text, minlength=piece.num_rows)
        prints = [pa.array(_fingerprint(text, token, piece.num_rows, seed)) for seed in (1, 2)]
        size = np.maximum(SKETCH_WORDS, 1 << np.ceil(np.log2(np.maximum(n / 32, 1))).astype(np.int64))
        sketches = []
        for size in (np.full(piece.num_rows, SKETCH_WORDS), np.where(size > SKETCH_WORDS, size, 0)):
            starts = np.concatenate([[0], np.cumsum(size)])
            marked = size[text] > 0
            at, bits = text[marked], token[marked]
            sketch = np.zeros(starts[-1], dtype=np.uint64)
            np.bitwise_xor.at(sketch, starts[at] + (bits >> np.uint64(6)).astype(np.int64) % size[at], np.uint64(1) << (bits & np.uint64(63)))
            sketches.append(pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(sketch.view(np.int64))))
        yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(n.astype(np.int64)), *prints, *sketches], names=["id", "n", "p1", "p2", "sketch", "wide"])


def _index(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """First shingles of every set: token, id, n (set size), at (position from 0), print (of the whole set)."""
    order = np.argsort(frequent)
    sent = documents.sparkSession.sparkContext.broadcast((frequent[order], order))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = sent.value
        for piece in pieces(batches, "text", SET_BYTES):
            text, token = shingle_sets(piece.column("text"))
            prints = _fingerprint(text, token, piece.num_rows, 1)
            at = np.minimum(np.searchsorted(known, token), max(len(known) - 1, 0))
            often = np.flatnonzero(known[at] == token) if len(known) else np.empty(0, int)
            rare = np.ones(len(token), dtype=bool)
            rare[often] = False
            often = often[np.lexsort((rank[at[often]], text[often]))] if len(often) else often
            sequence = np.concatenate([np.flatnonzero(rare), often])
            sequence = sequence[np.argsort(text[sequence], kind="stable")]
            text, token = text[sequence], token[sequence]
            n = np.bincount(text, minlength=piece.num_rows)
            place = np.arange(len(text)) - (np.cumsum(n) - n)[text]
            first = place <= (n - _least_overlap(n))[text]
            text = text[first]
            columns = [pa.array(token[first].astype(np.int64)), piece.column("id").take(pa.array(text)), pa.array(n[text].astype(np.int32)), pa.array(place[first].astype(np.int32)), pa.array(prints[text])]
            yield pa.RecordBatch.from_arrays(columns, names=["token", "id", "n", "at", "print"])

    return documents.mapInArrow(cut, "token long, id long, n int, at int, print long")


def _shared(index: DataFrame) -> DataFrame:
    """Index lists of at least two different sets: token, id, n, at, and the list's first set as pivot and n_pivot.
    Of equal sets, the one with the smallest id stays."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted.  One row is held back where its list may end or go on in the next batch.
        last = (None, None)
        pivot = waiting = None
        for batch in batches:
            token, prints = batch.column("token").to_numpy(), batch.column("print").to_numpy()
            if not len(token):
                continue
            new = np.concatenate([[last != (token[0], prints[0])], (token[1:] != token[:-1]) | (prints[1:] != prints[:-1])])
            last = (token[-1], prints[-1])
            rows = np.stack([batch.column(c).to_numpy().astype(np.int64)[new] for c in ("token", "id", "n", "at")])
            if waiting is not None:
                rows = np.concatenate([waiting, rows], axis=1)
            if not rows.shape[1]:
                continue
            token = rows[0]
            head = np.concatenate([[pivot is None or pivot[0] != token[0]], token[1:] != token[:-1]])
            first = np.maximum.accumulate(np.where(head, np.arange(len(token)), -1))
            pivots = np.where(first >= 0, rows[1:3, first], pivot[1:3, None] if pivot is not None else 0)
            alone = head & np.concatenate([token[1:] != token[:-1], [True]])
            waiting = rows[:, -1:] if alone[-1] else None
            if not alone[-1] and first[-1] >= 0:
                pivot = rows[:, first[-1]]
            yield pa.RecordBatch.from_arrays([pa.array(c[~alone]) for c in [*rows, *pivots]], names=["token", "id", "n", "at", "pivot", "n_pivot"])

    return index.repartition("token").sortWithinPartitions("token", "print", "id").mapInArrow(keep, "token long, id long, n long, at long, pivot long, n_pivot long")


def _close_sketches() -> Column:
    """False for sets a and b whose sketches differ in more bits than similar sets can in shingles."""
    part, whole = SIMILARITY
    differ = sum(F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH_WORDS))
    return differ * (whole + part) <= (F.col("n_a") + F.col("n_b")) * (whole - part)


def _close_wide_sketches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) whose wide sketches, folded to the same length, allow the similarity; pairs of small sets stay."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, whole = SIMILARITY
        for batch in batches:
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            flat, starts = [], []
            for name in ("wide_a", "wide_b"):
                column = batch.column(name)
                flat.append(column.values.to_numpy().view(np.uint64))
                starts.append(column.offsets.to_numpy())
            near = np.ones(batch.num_rows, dtype=bool)
            for i in np.flatnonzero((np.diff(starts[0]) > 0) & (np.diff(starts[1]) > 0)):
                a, b = (v[s[i] : s[i + 1]] for v, s in zip(flat, starts))
                size = min(len(a), len(b))
                differ = np.bitwise_count(np.bitwise_xor.reduce(np.concatenate([a, b]).reshape(-1, size))).sum()
                near[i] = differ * (whole + part) <= total[i] * (whole - part)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    wide = sets.select("id", "n", "wide").dropDuplicates(["id"])
    for end in ("a", "b"):
        pairs = pairs.join(wide.toDF(end, f"n_{end}", f"wide_{end}"), end)
    return pairs.mapInArrow(keep, "a long, b long")


def _verify(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs (a, b) with whether their sets reach the similarity.  Only texts of these pairs are shuffled."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, whole = SIMILARITY
        for piece in pieces(batches, "text_b", SET_BYTES):
            sets = []
            for name in ("text_a", "text_b"):
                text, token = shingle_sets(piece.column(name))
                sets.append((text.astype(np.uint64) << np.uint64(TOKEN_BITS)) | token)
            common = np.intersect1d(*sets, assume_unique=True) >> np.uint64(TOKEN_BITS)
            common = np.bincount(common.astype(np.int64), minlength=piece.num_rows)
            total = sum(np.bincount((s >> np.uint64(TOKEN_BITS)).astype(np.int64), minlength=piece.num_rows) for s in sets) - common
            yield pa.RecordBatch.from_arrays([piece.column("a"), piece.column("b"), pa.array((common * whole >= total * part) & (common > 0))], names=["a", "b", "linked"])

    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    if pairs.count() <= BROADCAST_PAIRS:
        ends = F.broadcast(ends)
    texts = documents.join(ends, "id", "left_semi").dropDuplicates(["id"])
    joined = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, linked boolean")


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of every document's set and its component of linked documents: id, n_shingles, component_id.

    component_id is the smallest id reachable by links.  Documents without words are linked with nothing.  Rows with
    equal ids must have equal texts; each row gives a row.
    """
    part, whole = SIMILARITY
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sets = stage(documents.mapInArrow(_describe, "id long, n long, p1 long, p2 long, sketch array<long>, wide array<long>"), "shingle-sets")
    groups = sets.where("n > 0").groupBy("n", "p1", "p2").agg(F.min("id").alias("first"))
    equal = stage(sets.where("n > 0").join(groups, ["n", "p1", "p2"]).select("id", "first").distinct(), "equal-sets")
    lists = stage(_shared(_index(documents.where("id IS NOT NULL"), _frequent_shingles(documents))), "shingle-lists")
    sketches = sets.select("id", "sketch").dropDuplicates(["id"])
    tested = None
    similar_size = F.least("n_a", "n_b") * whole >= F.greatest("n_a", "n_b") * part
    labels = lists.select("id", F.col("id").alias("component")).distinct()
    for turn in range(3):
        if turn:
            known = lists.select("token", "id", "n", "at").join(labels, "id")
            pivot = F.min_by(F.struct("id", "n", "component"), F.xxhash64("component", "id", F.lit(turn)))
            spread = known.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"), pivot.alias("pivot")).where("low < high")
        if turn < 2:
            if turn:
                # A list within one component stays so; only the others are read again.
                lists = stage(known.join(spread.select("token", F.col("pivot.id").alias("pivot"), F.col("pivot.n").alias("n_pivot"), F.col("pivot.component").alias("pivot_component")), "token"), "shingle-lists")
            pairs = lists.where("component <> pivot_component" if turn else "id <> pivot")
            pairs = pairs.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"), F.col("n").alias("n_a"), F.col("n_pivot").alias("n_b")).where(similar_size).distinct()
            for end in ("a", "b"):
                pairs = pairs.join(sketches.toDF(end, f"sketch_{end}"), end)
            pairs = pairs.where(_close_sketches())
        else:
            # Blocks of sizes within a factor of 4/3: similar sets lie in the same or neighbouring blocks.
            # The smaller set is on the left, so the right side needs only its own block and the one below.
            block = F.floor(F.log("n") / float(np.log(whole / part)))
            left = known.join(spread.select("token"), "token", "left_semi").join(sketches, "id")
            right = left.select("token", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"), F.col("component").alias("component_a"), F.col("sketch").alias("sketch_a"), block.alias("block"))
            # A set meets similar ones that are no smaller among fewer of its first shingles.
            left = right.where(F.col("at_a") * (whole + part) <= F.col("n_a") * (whole - part))
            right = right.toDF("token", "b", "n_b", "at_b", "component_b", "sketch_b", "block").withColumn("block", F.explode(F.array(*[F.col("block") + k for k in (-1, 0)])))
            # At their first shared shingle, sets can share only this one and those behind it.  Every pair meets there.
            both = F.col("n_a") + F.col("n_b")
            most = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
            enough = (most * (whole + part) >= both * part) & _close_sketches()
            pairs = left.join(right, ["token", "block"]).where("(n_a < n_b OR n_a = n_b AND a < b) AND component_a <> component_b").where(similar_size & enough)
            pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        pairs = pairs.select("a", "b").distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        found = stage(_verify(stage(_close_wide_sketches(pairs, sets), "candidate-pairs"), documents), "compared-sets")
        tested = found.select("a", "b") if tested is None else tested.unionByName(found.select("a", "b"))
        linked = found.where("linked")
        if linked.isEmpty():
            continue
        # Only links between the components known so far are left to contract.
        ends = [labels.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component")) for end in ("a", "b")]
        merged = components(linked.join(ends[0], "a").join(ends[1], "b").select(F.col("a_component").alias("a"), F.col("b_component").alias("b")))
        labels = stage(labels.join(merged.toDF("component", "_merged"), "component", "left").select("id", F.coalesce("_merged", "component").alias("component")), "similar-groups")
    groups = equal.join(labels.withColumnRenamed("id", "first"), "first", "left").select(F.col("id").alias("node"), F.coalesce("component", "first").alias("component"))
    joined = sets.join(groups, F.col("id") == F.col("node"), "left")
    return joined.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without their near duplicates: of each component, the document with the smallest id.

    Ids are taken to be unique: all rows of a kept id stay, and so do rows without an id.
    """
    copies = similar_groups(documents, id_column, text).where("component_id <> id").select(F.col("id").alias(id_column)).distinct()
    return documents.alias("d").join(copies.alias("c"), F.col(f"d.{id_column}") == F.col(f"c.{id_column}"), "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
