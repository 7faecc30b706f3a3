"""Collocations: phrases whose words occur together far more often than apart.

Words get ids by frequency, so a pair of words is a cell of a large square, and the frequent cells lie near its
corner.  Tasks cut the square into tiles.  A tile with many occurrences is counted in a dense array addressed by the two
ids; the cells of all other tiles are sorted and counted in runs.  Frequent pairs get ids by frequency in turn, and
a pair with the word after it is again a cell of such a square; so phrases grow word by word.

Only the most frequent words and phrases have small ids, in a broadcast table of fixed size.  All others are told
apart by a 64-bit hash and are looked up by joins.  A bitmap of fixed size skips phrases with a rare part;
where it errs, the rare phrase is counted too and dropped later.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.llm.ranking import top_rows
from cytocohort.llm.words import mix, pieces, separators, split_words
from cytocohort.sources.stage import stage

PIECE_BREAKS = separators(b".,;:!?\n\v\f\r")
WORD_BREAKS = PIECE_BREAKS | separators(b" \t")
#: Words, and phrases of each length, with small ids.
RANKED = 1 << 16
#: Longer words never get a small id, so the broadcast table has a bounded size.
RANKED_BYTES = 64
#: Side of a tile; a tile is counted densely from so many occurrences.
TILE = 1 << 9
DENSE = TILE * TILE // 4
#: Occurrences counted at once.
HELD = 1 << 21
#: Bits of the map of frequent phrases: 8 MB.
MAP_BITS = 26
_BLOCK_BITS = 19
_UNRANKED = np.uint64(1 << 63)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Known:
    """Frequent phrases of one length: keys with small ids, and a bitmap over the keys of all."""

    keys: np.ndarray
    ids: np.ndarray
    bits: np.ndarray

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that are not frequent."""
        at = (keys >> np.uint64(64 - MAP_BITS)).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    def units(self, keys: np.ndarray) -> np.ndarray:
        """Small ids by frequency, and for other keys the key with its top bit set."""
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        found = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), dtype=bool)
        units = keys | _UNRANKED
        units[found] = self.ids[at[found]]
        return units


def joined_key(row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Key of the phrase made of the unit `row` and the word `column`."""
    return mix(mix(row + np.uint64(0x632BE59BD9B4E019)) + column)


def count_cells(row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids with their number."""
    small = (row < RANKED) & (column < RANKED)
    side, size = np.uint64(RANKED // TILE), np.uint64(TILE)
    r, c = row[small], column[small]
    tile = ((r // size) * side + c // size).astype(np.int64)
    per_tile = np.bincount(tile)
    out = []
    for dense in np.flatnonzero(per_tile >= DENSE):
        inside = tile == dense
        cells = np.bincount((r[inside] % size * size + c[inside] % size).astype(np.int64), minlength=TILE * TILE)
        at = np.flatnonzero(cells).astype(np.uint64)
        out.append((np.uint64(dense) // side * size + at // size, np.uint64(dense) % side * size + at % size, cells[at.astype(np.int64)]))
    sparse = per_tile[tile] < DENSE if len(tile) else np.empty(0, dtype=bool)
    cell, n = np.unique(r[sparse] * np.uint64(RANKED) + c[sparse], return_counts=True)
    out.append((cell // np.uint64(RANKED), cell % np.uint64(RANKED), n))
    r, c = row[~small], column[~small]
    order = np.argsort(joined_key(r, c))
    r, c = r[order], c[order]
    new = np.flatnonzero(np.concatenate([[True], (r[1:] != r[:-1]) | (c[1:] != c[:-1])])) if len(r) else np.empty(0, int)
    out.append((r[new], c[new], np.diff(np.append(new, len(r)))))
    return tuple(np.concatenate(x) for x in zip(*out))


def _word_keys(piece: pa.RecordBatch):
    """Words of a piece, their keys (which tell languages apart) and how many piece breaks precede each."""
    words = split_words(piece.column("text"), WORD_BREAKS)
    breaks = np.cumsum(PIECE_BREAKS[words.data], dtype=np.int32)
    return words, mix(words.key + piece.column("lang_key").to_numpy().view(np.uint64)[words.text]), breaks[words.start] if len(words.start) else breaks[:0]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each piece of the table, and a row without a word for each language's total."""
    for piece in pieces(batches, "text"):
        words, keys, _ = _word_keys(piece)
        key, first, n = np.unique(keys, return_index=True, return_counts=True)
        start, length = words.start[first], (words.end - words.start)[first]
        offsets = np.concatenate([[0], np.cumsum(length)])
        taken = _LOWER[words.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)]]
        text = pa.LargeStringArray.from_buffers(len(key), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)).cast(pa.string())
        lang = piece.column("lang").take(pa.array(words.text[first]))
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), lang, text, pa.array(n)], names=["key", "lang", "phrase", "n"])
        texts = np.flatnonzero(words.counts())
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(texts), pa.int64()), piece.column("lang").take(pa.array(texts)), pa.nulls(len(texts), pa.string()), pa.array(words.counts()[texts])], names=["key", "lang", "phrase", "n"]
        )


def _known(frequent: DataFrame) -> Known:
    """Ids and bitmap of a table of frequent phrases (key, n and phrase)."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            at = batch.column("key").to_numpy().view(np.uint64) >> np.uint64(64 - MAP_BITS)
            block = (at >> np.uint64(_BLOCK_BITS)).astype(np.int64)
            for b in np.unique(block).tolist():
                np.bitwise_or.at(blocks.setdefault(b, np.zeros(1 << (_BLOCK_BITS - 3), np.uint8)), (at[block == b] % np.uint64(1 << _BLOCK_BITS) >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at[block == b] & np.uint64(7)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int64()), pa.array([b.tobytes() for b in blocks.values()], pa.binary())], names=["block", "bits"])

    bits = np.zeros((1 << (MAP_BITS - _BLOCK_BITS), 1 << (_BLOCK_BITS - 3)), dtype=np.uint8)
    block = F.shiftrightunsigned("key", 64 - MAP_BITS + _BLOCK_BITS)
    for row in frequent.select("key", block.alias("block")).repartition("block").select("key").mapInArrow(draw, "block long, bits binary").collect():
        bits[row["block"]] |= np.frombuffer(row["bits"], dtype=np.uint8)
    top = frequent.where(F.octet_length("phrase") <= RANKED_BYTES).orderBy(F.desc("n"), "key").limit(RANKED).select("key").toArrow()
    keys = top.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Known(keys[order], order.astype(np.uint64), bits.reshape(-1))


def _with_units(frequent: DataFrame, known) -> DataFrame:
    """The table with each phrase's unit: its small id, or a negative number made from its key."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("unit", pa.array(known.value.units(batch.column("key").to_numpy().view(np.uint64)).view(np.int64)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frequent.schema)
    return frequent.mapInArrow(add, f"{schema}, unit long")


def _count_longer(documents: DataFrame, known: list) -> DataFrame:
    """Phrases of one more word than the longest known ones: row (unit of all but the last word), col (unit of the last), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, held = [k.value for k in known], []

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                row, column, n = count_cells(*(np.concatenate(x) for x in zip(*held)))
                held.clear()
                for at in range(0, len(n), 1 << 17):
                    yield pa.RecordBatch.from_arrays([pa.array(x[at : at + (1 << 17)].view(np.int64)) for x in (row, column, n)], names=["row", "col", "n"])

        for piece in pieces(batches, "text"):
            words, key, breaks = _word_keys(piece)
            word, fine = levels[0].units(key), levels[0].frequent(key)
            unit = word
            for length in range(2, len(levels) + 2):
                n = max(len(word) - length + 1, 0)
                together = (words.text[:n] == words.text[length - 1 :][:n]) & (breaks[:n] == breaks[length - 1 :][:n])
                # Both parts of one word less must be frequent.
                fine = together & fine[:n] & fine[1:][:n]
                if length <= len(levels):
                    longer = joined_key(unit[:n], word[length - 1 :][:n])
                    unit, fine = levels[length - 1].units(longer), fine & levels[length - 1].frequent(longer)
            held.append((unit[:n][fine], word[length - 1 :][:n][fine]))
            if sum(len(h[0]) for h in held) >= HELD:
                yield from flush()
        yield from flush()

    return documents.mapInArrow(count, "row long, col long, n long").groupBy("row", "col").agg(F.sum("n").alias("n"))


def _look_up(rows: DataFrame, table: DataFrame, unit: str) -> DataFrame:
    """Inner join on a unit column.  Frequent units, which many rows may share, are joined by a broadcast of at most `RANKED` short rows."""
    parts = [rows.where(F.col(unit) >= 0).join(F.broadcast(table.where(F.col(unit) >= 0)), unit), rows.where(F.col(unit) < 0).join(table.where(F.col(unit) < 0), unit)]
    return parts[0].unionByName(parts[1])


def _score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a*a / (l*r)), in decimals of 38 digits."""
    wide = lambda c: c.cast("decimal(16,0)")
    return F.call_function("div", (wide(whole) * wide(whole)).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)"), wide(left) * wide(right))


def collocations(documents: DataFrame, k: int = 2000, longest: int = 3, least: int = 10, covered: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """The k strongest phrases of 2 to `longest` words in each language: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs a times, at least `least`; its two parts at the weakest cut occur l and r times, and the language has n words.
    Phrases never cross punctuation or line ends.  One that mostly (`covered` percent) occurs inside a longer phrase is left out.
    Null texts are empty; a null language is `und`.  Repeated rows count each time.
    """
    language = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    documents = documents.select(F.col(text).cast("string").alias("text"), language.alias("lang"), F.xxhash64(language).alias("lang_key"))
    counted = documents.mapInArrow(_count_words, "key long, lang string, phrase string, n long").groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n"))
    counted = stage(counted.where(F.col("key").isNull() | (F.col("n") >= least)), "words")
    context = documents.sparkSession.sparkContext
    totals = counted.where("key IS NULL").select("lang", F.col("n").alias("total"))
    frequent = counted.where("key IS NOT NULL")
    known, phrases = [], []
    none = F.array().cast("array<bigint>")
    # heads and tails: how often the first 1, 2, ... words and what follows them occur; rest: unit of all but the first word.
    for length in range(1, longest + 1):
        if length > 1:
            rows = _count_longer(documents, known).where(F.col("n") >= least)
            rows = stage(rows, "phrase-counts")
            before, words = phrases[-1], phrases[0]
            first = before.select(F.col("unit").alias("row"), "lang", F.col("phrase").alias("start"), F.concat("heads", F.array("n")).alias("heads"), F.col("rest").alias("_rest"))
            last = words.select(F.col("unit").alias("col"), F.col("phrase").alias("end"), F.col("n").alias("end_n"))
            rows = _look_up(_look_up(rows, first, "row"), last, "col").withColumn("phrase", F.concat_ws(" ", "start", "end"))
            if length == 2:
                rows = rows.withColumn("tails", F.array("end_n")).withColumn("rest", F.col("col"))
            else:
                tail = before.select(F.col("row").alias("_rest"), "col", F.concat(F.array("n"), "tails").alias("tails"), F.col("unit").alias("rest"))
                rows = rows.join(tail, ["_rest", "col"])
            frequent = rows.select("row", "col", "n", "lang", "phrase", "heads", "tails", "rest")
            if length < longest:
                frequent = frequent.mapInArrow(_add_key, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in frequent.schema) + ", key long")
                frequent = stage(frequent, "phrases")
        if length < longest:
            known.append(context.broadcast(_known(frequent)))
            frequent = _with_units(frequent, known[-1])
            if length == 1:
                frequent = frequent.withColumns({"heads": none, "tails": none, "rest": F.lit(None).cast("long")})
        phrases.append(stage(frequent, "phrases"))
    judged = []
    for shorter, longer in zip(phrases[1:], [*phrases[2:], None]):
        if longer is not None:
            inside = longer.select("n", F.explode(F.array("row", "rest")).alias("unit")).groupBy("unit").agg(F.max("n").alias("longer"))
            shorter = shorter.join(inside, "unit", "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True)))
        judged.append(shorter.select("lang", "phrase", F.col("n").alias("a"), "heads", "tails"))
    cuts = F.transform(F.arrays_zip("heads", "tails"), lambda c, i: F.struct(_score(F.col("a"), c["heads"], c["tails"]).alias("score"), i.alias("cut"), c["heads"].alias("l"), c["tails"].alias("r")))
    scored = reduce(DataFrame.unionByName, judged).withColumn("weakest", F.array_min(cuts)).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    best = top_rows(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], k, "rank")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, column = (batch.column(name).to_numpy().view(np.uint64) for name in ("row", "col"))
        yield batch.append_column("key", pa.array(joined_key(row, column).view(np.int64)))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
