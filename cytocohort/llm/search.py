"""Ranked lexical search of all documents, by bit-sliced Bloom signatures.

Every task turns its documents into signatures: a bitmap over documents for each signature row.  The rows of a
term show which documents may hold it, and never miss one that does.  Weighted sums of these bitmaps
give each document an upper bound for every item.  All documents whose bound reaches the
item's k-th best score so far are scored exactly; the others provably cannot be among the best.

Further signature terms say that a term occurs twice or four times, which keeps the bounds close to the scores.
Documents are grouped by size, so that long ones do not fill the signatures of short ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytocohort.llm.ranking import top_rows
from cytocohort.llm.words import mix, pieces, separators, split_words

#: ASCII characters other than letters and digits part terms.
TERM_BREAKS = separators(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Item terms searched for at once; a larger set of items is searched in blocks of about this size.
BLOCK_TERMS = 1 << 15
#: Documents in one bitmap.
BLOCK_DOCUMENTS = 128
#: Signature rows set by each term.
HASHES = 3
#: A signature has 16 to 32 rows for each distinct term, and at most this many.
MOST_ROWS = 1 << 20
#: Occurrences from which a term sets further rows.
LEVELS = (1, 2, 4)
_APART = np.uint64(0x9FB21C651E98DF25)
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Items:
    """Terms of several items: for each item its distinct terms (as places in the sorted `keys`) and their number."""

    keys: np.ndarray
    first: np.ndarray
    term: np.ndarray
    repeats: np.ndarray

    @staticmethod
    def of(texts: list[str | None]) -> Items:
        words = split_words(pa.array(texts, pa.string()), TERM_BREAKS)
        keys, place = np.unique(words.key, return_inverse=True)
        cells, repeats = np.unique(words.text * max(len(keys), 1) + place, return_counts=True)
        item, term = cells // max(len(keys), 1), cells % max(len(keys), 1)
        return Items(keys, np.searchsorted(item, np.arange(len(texts) + 1)), term, repeats)


def part(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What tf occurrences add for each unit of a term's weight in a document of relative length m."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted values in sorted keys, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)


def _statistics(documents: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms, and the documents that hold each item term."""
    sent = documents.sparkSession.sparkContext.broadcast(items.keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = sent.value
        seen = np.zeros(len(keys) + 2, dtype=np.int64)
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"), TERM_BREAKS)
            at, known = _find(keys, words.key)
            cells = np.unique(words.text[known] * len(keys) + at[known])
            seen[:-2] += np.bincount(cells % max(len(keys), 1), minlength=len(keys))
            seen[-2:] += np.count_nonzero(words.counts()), len(words.key)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], names=["term", "n"])

    total = np.zeros(len(items.keys) + 2, dtype=np.int64)
    for row in documents.select("text").mapInArrow(count, "term long, n long").where("n > 0").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row["term"]] = row["n"]
    return int(total[-2]), int(total[-1]), total[:-2]


class _Documents:
    """Terms of a piece of the table, ready for bounds and exact scores."""

    def __init__(self, piece: pa.RecordBatch, n_documents: int, n_terms: int) -> None:
        words = split_words(piece.column("text"), TERM_BREAKS)
        self.n = words.counts()
        self.m = 25 + 75 * self.n * n_documents // n_terms
        code = mix(words.key + words.text.astype(np.uint64) * _APART)
        order = np.argsort(code)
        code = code[order]
        new = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else np.empty(0, int)
        self.code, self.tf = code[new], np.diff(np.append(new, len(code)))
        self.text, self.key = words.text[order[new]], words.key[order[new]]
        self.id = piece.column("id").fill_null(_NO_ID).to_numpy()

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Documents of similar size with their signatures: one packed bitmap for each row."""
        distinct = np.bincount(self.text, minlength=len(self.n))
        size = np.frexp(distinct)[1]
        by_size = np.argsort(size, kind="stable")
        by_size = by_size[distinct[by_size] > 0]
        by_text = np.argsort(self.text, kind="stable")
        ends = np.cumsum(distinct)
        for group in np.split(by_size, np.flatnonzero(np.diff(size[by_size])) + 1):
            for start in range(0, len(group), BLOCK_DOCUMENTS):
                inside = group[start : start + BLOCK_DOCUMENTS]
                rows = min(1 << (int(size[inside[0]]) + 4), MOST_ROWS) if len(inside) else 1
                bits = np.zeros((rows, -(-len(inside) // 8) * 8), dtype=bool)
                cells = np.concatenate([by_text[ends[d] - distinct[d] : ends[d]] for d in inside]) if len(inside) else np.empty(0, int)
                column = np.repeat(np.arange(len(inside)), distinct[inside])
                for level, least in enumerate(LEVELS):
                    often = self.tf[cells] >= least
                    bits[signature_rows(self.key[cells[often]], level, rows), column[often, None]] = True
                yield inside, np.packbits(bits, axis=1)

    def scores(self, items: Items, weight: np.ndarray, item: np.ndarray, document: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of item and document."""
        n = items.first[item + 1] - items.first[item]
        ends = np.cumsum(n)
        at = np.arange(ends[-1]) - np.repeat(ends - n - items.first[item], n)
        where = np.repeat(document, n)
        place, known = _find(self.code, mix(items.keys[items.term[at]] + where.astype(np.uint64) * _APART))
        tf = np.where(known, self.tf[place], 0)
        return np.add.reduceat(weight[at] * part(tf, self.m[where]), ends - n)


def signature_rows(keys: np.ndarray, level: int, rows: int) -> np.ndarray:
    """Rows that a term sets, one line for each key; rows is a power of two."""
    mixed = mix(keys + np.uint64(level + 1) * _APART)
    return np.stack([(mixed >> np.uint64(21 * k)) & np.uint64(rows - 1) for k in range(HASHES)], axis=1).astype(np.int64)


def _bounds(docs: _Documents, inside: np.ndarray, bits: np.ndarray, items: Items, weight: np.ndarray) -> np.ndarray:
    """Upper bound of the score of each item (line) in each document of a block."""
    most = [part(np.full(len(inside), LEVELS[k + 1] - 1) if k + 1 < len(LEVELS) else docs.n[inside], docs.m[inside]) for k in range(len(LEVELS))]
    bound = np.zeros((len(items.first) - 1, len(inside)), dtype=np.int64)
    filled = np.flatnonzero(np.diff(items.first))
    for level in range(len(LEVELS)):
        slices = np.bitwise_and.reduce(bits[signature_rows(items.keys, level, len(bits))], axis=1)
        held = np.unpackbits(slices, axis=1, count=len(inside))
        step = most[level] - (most[level - 1] if level else 0)
        bound[filled] += np.add.reduceat(held[items.term] * weight[:, None], items.first[filled], axis=0) * np.maximum(step, 0)
    return bound


def _best_in_task(documents: DataFrame, items: Items, k: int) -> DataFrame:
    """The k best documents of each item in every task: item (its number), id, score."""
    n_documents, n_terms, df = _statistics(documents, items)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(d) + 1))) for d in df], dtype=np.int64)
    sent = documents.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = sent.value
        weight = weights[items.term] * items.repeats
        n_items = len(items.first) - 1
        best = np.empty((3, 0), dtype=np.int64)
        enough = np.ones(n_items, dtype=np.int64)

        def add(item: np.ndarray, document: np.ndarray) -> None:
            nonlocal best
            if not len(item):
                return
            found = np.stack([item, docs.id[document], docs.scores(items, weight, item, document)])
            best = np.concatenate([best, found[:, found[2] > 0]], axis=1)
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            best = best[:, place < k]
            last = best[:, place[place < k] == k - 1]
            enough[last[0]] = last[2]

        for piece in pieces(batches, "text"):
            docs = _Documents(piece, n_documents, n_terms)
            for inside, bits in docs.blocks():
                bound = _bounds(docs, inside, bits, items, weight)
                # The most promising documents first: their scores exclude most others.
                likely = np.argpartition(-bound, min(k, len(inside)) - 1, axis=1)[:, :k]
                open_ = bound >= enough[:, None]
                first = np.zeros_like(open_)
                np.put_along_axis(first, likely, True, axis=1)
                for chosen in (first, ~first):
                    item, column = np.nonzero(open_ & chosen & (bound >= enough[:, None]))
                    add(item, inside[column])
        ids = pa.array(best[1], mask=best[1] == _NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), ids, pa.array(best[2])], names=["item", "id", "score"])

    return documents.mapInArrow(search, "item long, id long, score long")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The k documents with the highest score above 0 for each item: item_id, rank, doc_id, score.

    Equal scores are ordered by document id, a null id last.  Null and empty texts have no terms: such documents are
    never found and such items find nothing.  Repeated rows of an item count once; an item id with
    several texts has a ranking for each text.  Every document row is a document.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").alias("text")).where("text IS NOT NULL").distinct()
    # A term and the character after it take at least two bytes.
    length = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-length // (2 * BLOCK_TERMS)) or 1
    result = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        numbered = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        found = top_rows(_best_in_task(documents, Items.of([r["text"] for r in rows]), k), ["item"], [F.desc("score"), F.asc_nulls_last("id")], k, "rank")
        found = found.join(numbered, "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score")
        result = found if result is None else result.unionByName(found)
    return result


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where benchmark content may come from."""
    return best_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
