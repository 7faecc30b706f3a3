"""Exact token counts of whole texts, without tokenizing the frequent words.

A subword model of the byte-pair kind whose pieces never run on past a word
border splits every word (with the spaces before it) on its own.  The token
count of a text is then the sum over its words.  Two tiers hold word lengths:

1. a compact table of the corpus's most frequent words, hashed and sorted, which
   the driver encodes once and broadcasts (its size is a parameter);
2. a cache in each Python worker for all other words, which the worker encodes
   when it first meets them.

No word is ever shuffled for counting.  The frequent words come from one pass in which each
task reports its own most frequent ones; the choice decides speed only, since a word outside the
table is encoded by the library itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytocohort.llm.words import Words, mix, pieces, separators, split_words, text_bytes

SPACE = separators(b" ")
MARK = "▁"  # what the models write for a space
FREQUENT_WORDS = 1 << 16
WORDS_PER_TASK = 1 << 12
CACHED_WORDS = 1 << 20

_models: dict[str, object] = {}
_caches: dict[str, dict[int, int]] = {}


def _model(path: str):
    """The tokenizer of a model file, loaded once for each process."""
    if path not in _models:
        from sentencepiece import SentencePieceProcessor

        _models[path] = SentencePieceProcessor(model_file=path)
    return _models[path]


def splits_at_words(path: str) -> bool:
    """Whether the model's counts add up over words: it keeps texts as they are, puts
    a space mark before each text, and no piece holds a mark behind other characters."""
    model = _model(path)
    inner = any(MARK in piece.lstrip(MARK) for piece in map(model.id_to_piece, range(model.get_piece_size())))
    probe = "a  B\nÅﬁ "  # white space, a compatibility character and a closing space, which normalising would change
    return not inner and model.decode(model.encode(probe)) == probe and model.encode("a", out_type=str)[0].startswith(MARK)


def _lead(words: Words) -> np.ndarray:
    """Spaces before each word beyond the usual one (none at a text's start)."""
    before = words.offsets[words.text]
    follows = np.flatnonzero(words.text[1:] == words.text[:-1]) + 1
    before[follows] = words.end[follows - 1] + 1
    return words.start - before


def _keyed(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    words = split_words(column, SPACE, fold_case=False)
    lead = _lead(words)
    odd = np.flatnonzero(lead)
    if len(odd):
        words.key[odd] = mix(words.key[odd] + lead[odd].astype(np.uint64))
    return words, lead, words.key


def _frequent(df: DataFrame, text: str, per_task: int, total: int) -> list[str]:
    """The most frequent words of the corpus, from each task's most frequent ones."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for piece in pieces(batches, text):
            words, lead, keys = _keyed(piece.column(text))
            _, at, n = np.unique(keys[lead == 0], return_index=True, return_counts=True)
            top = np.argsort(-n, kind="stable")[:per_task]
            at = np.flatnonzero(lead == 0)[at[top]]
            raw = words.data.tobytes()
            for s, e, k in zip(words.start[at].tolist(), words.end[at].tolist(), n[top].tolist()):
                if e - s <= 64:
                    word = raw[s:e].decode("utf-8")
                    counts[word] = counts.get(word, 0) + k
            if len(counts) > 16 * per_task:
                counts = dict(sorted(counts.items(), key=lambda x: -x[1])[: 8 * per_task])
        best = sorted(counts.items(), key=lambda x: -x[1])[:per_task]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in best], pa.string()), "n": pa.array([n for _, n in best], pa.int64())})

    seen = df.select(F.col(text).cast("string").alias(text)).mapInArrow(report, "word string, n long")
    top = seen.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(total)
    return [row["word"] for row in top.collect()]


def _table(words: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted word hashes with their token counts."""
    keys = _keyed(pa.array(words, pa.string()))[2] if words else np.empty(0, np.uint64)
    lengths = np.fromiter(map(len, _model(path).encode(words, num_threads=1)), np.int32, len(words)) if words else np.empty(0, np.int32)
    order = np.argsort(keys)
    return keys[order], lengths[order]


def count_tokens(df: DataFrame, model_path: str, id_column: str = "doc_id", text: str = "text", frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Token count of every row's whole text: id_column, n_bytes, n_tokens.

    Counts equal those of the tokenizer library without special tokens.  A null or empty text has
    none.  Repeated rows each give a row; other columns of df are left out.
    model_path must be readable on every executor.
    """
    spark = df.sparkSession
    additive = splits_at_words(model_path)
    table = spark.sparkContext.broadcast(_table(_frequent(df, text, WORDS_PER_TASK, frequent_words) if additive else [], model_path))
    rows = df.select(F.col(id_column), F.col(text).cast("string").alias("_text"))
    schema = T.StructType([rows.schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, lengths = table.value
        model, cache = _model(model_path), _caches.setdefault(model_path, {})
        for piece in pieces(batches, "_text"):
            column = piece.column(1)
            n = _count_piece(column, known, lengths, model, cache) if additive else _count_whole(column, range(len(column)), model)
            sizes = np.diff(text_bytes(column)[1])
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(sizes, pa.int64()), pa.array(n, pa.int64())], names=schema.names)

    return rows.mapInArrow(count, schema)


def _count_whole(column: pa.Array, rows, model) -> np.ndarray:
    return np.array([len(model.encode(column[int(i)].as_py() or "")) for i in rows], dtype=np.int64)


def _count_piece(column: pa.Array, known: np.ndarray, lengths: np.ndarray, model, cache: dict[int, int]) -> np.ndarray:
    words, lead, keys = _keyed(column)
    found = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    hit = known[found] == keys if len(known) else np.zeros(len(keys), dtype=bool)
    size = np.zeros(len(keys), dtype=np.int64)
    size[hit] = lengths[found[hit]]
    missed = np.flatnonzero(~hit)
    if len(missed):
        distinct, at, back = np.unique(keys[missed], return_index=True, return_inverse=True)
        if len(cache) + len(distinct) > CACHED_WORDS:
            cache.clear()
        keys_, at = distinct.tolist(), missed[at]
        new = [i for i, k in enumerate(keys_) if k not in cache]
        raw = words.data.tobytes()
        begins, ends = (words.start[at] - lead[at]).tolist(), words.end[at].tolist()
        for i, pieces_ in zip(new, model.encode([raw[begins[i] : ends[i]].decode("utf-8") for i in new], num_threads=1)):
            cache[keys_[i]] = len(pieces_)
        size[missed] = np.fromiter((cache[k] for k in keys_), np.int64, len(keys_))[back]
    total = np.bincount(words.text, weights=size, minlength=len(column)).astype(np.int64)
    # Texts that end in a space, or hold the mark itself, are encoded whole.
    data, offsets = words.data, words.offsets
    whole = np.zeros(len(column), dtype=bool)
    filled = np.flatnonzero(np.diff(offsets))
    whole[filled] = data[offsets[1:][filled] - 1] == 32
    mark = np.frombuffer(MARK.encode(), np.uint8)
    marks = np.flatnonzero((data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])) if len(data) > 2 else np.empty(0, int)
    whole[np.searchsorted(offsets, marks, side="right") - 1] = True
    rows = np.flatnonzero(whole)
    total[rows] = _count_whole(column, rows, model)
    return total


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of `limit` tokens.

    tokenizer_dir holds piece_bpe_32k.model; the default is the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
