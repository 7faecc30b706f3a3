"""Ordinal quality model of documents: a cumulative-link regression on graded ratings.

Each document has one real score, the sum of the weights of its hashed text features.  Ordered
thresholds cut the score axis into grades: P(grade > k) = sigmoid(score - threshold[k]).  All grades
share the weights, so even a rare grade is learnt from all ratings.  Two figures serve selection:
the expected grade, and the tail probability of reaching a wanted grade.

Features are the first three and five and the last two bytes of words, the letter
case of their first two bytes, and whether a word repeats the one before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cytocohort.llm.words import mix, pieces, split_words

FEATURE_BITS = 18
#: Ratings the model is fitted on at most: those whose hashed document id is smallest.
RATED_SAMPLE = 10_000
#: Grades of a rated document: harmful, poor, good.
GRADES = 3
KEEP_PROBABILITY = 0.5
#: Bytes of text whose features are found at once.  A byte of short words takes about a hundred bytes meanwhile.
FEATURE_BYTES = 1 << 20


@dataclass
class OrdinalModel:
    """Feature weights and ascending grade thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for every k, one row for each score."""
        return _sigmoid(score[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def features(column: pa.Array, bits: int = FEATURE_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of every text: text number, feature, value.  A text's values
    have a unit sum of squares beyond 256 features, so that long texts do not drown their signals."""
    w = split_words(column)
    exact = split_words(column, fold_case=False)
    kinds = []
    for k, part in enumerate((3, 5), start=1):
        kinds.append(w.part_keys(w.start, np.minimum(w.start + part, w.end)) + np.uint64(k))
    kinds.append(w.part_keys(np.maximum(w.end - 2, w.start), w.end) + np.uint64(3))
    shape = np.zeros(len(w.key), dtype=np.uint64)
    for at in (0, 1):
        byte = w.data[np.minimum(w.start + at, w.end - 1)]
        shape = shape * np.uint64(4) + ((byte > 64) & (byte < 91)) + 2 * ((byte > 96) & (byte < 123)).astype(np.uint64)
    kinds.append(shape.astype(np.uint64) + np.uint64(4 << 8))
    again = np.flatnonzero((exact.key[1:] == exact.key[:-1]) & (w.text[1:] == w.text[:-1]))
    text = np.concatenate([*[w.text] * len(kinds), w.text[again]]).astype(np.uint64)
    hashed = mix(np.concatenate([*kinds, np.full(len(again), 5 << 8, dtype=np.uint64)])) >> np.uint64(64 - bits)
    both, n = np.unique((text << np.uint64(bits)) | hashed, return_counts=True)
    text, hashed = (both >> np.uint64(bits)).astype(np.int64), (both & np.uint64((1 << bits) - 1)).astype(np.int64)
    value = 1 + np.log(n)
    norm = np.sqrt(np.maximum(np.bincount(text, weights=value**2, minlength=len(column)), 1))
    return text, hashed, (16 * value / norm[text]).astype(np.float32)


def _pack_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of rated texts as bytes: grade, feature numbers, values."""
    for piece in pieces(batches, "_text", FEATURE_BYTES):
        text, feature, value = features(piece.column("_text"))
        ends = np.cumsum(np.bincount(text, minlength=piece.num_rows))[:-1]
        packed = [[x.tobytes() for x in np.split(y, ends)] for y in (feature.astype(np.int32), value.astype(np.float16))]
        yield pa.RecordBatch.from_arrays([piece.column("_grade"), pa.array(packed[0], pa.binary()), pa.array(packed[1], pa.binary())], names=["grade", "feature", "value"])


def fit(rated: list[tuple[int, bytes, bytes]], grades: int = GRADES, rounds: int = 120, penalty: float = 3e-3, bits: int = FEATURE_BITS) -> OrdinalModel:
    """Fit the cumulative-link model to packed features of graded texts by full-batch Adam steps.

    Rare grades weigh more, by the square root of their rarity.  Without ratings, every document gets
    the same score.
    """
    weights, thresholds = np.zeros(1 << bits), np.arange(grades - 1, dtype=float) - (grades - 2) / 2
    if not rated:
        return OrdinalModel(weights.astype(np.float32), thresholds)
    rated = sorted(rated)
    grade = np.array([g for g, _, _ in rated])
    feature = np.frombuffer(b"".join(f for _, f, _ in rated), dtype=np.int32)
    value = np.frombuffer(b"".join(v for _, _, v in rated), dtype=np.float16).astype(np.float32)
    text = np.repeat(np.arange(len(grade), dtype=np.int32), [len(f) // 4 for _, f, _ in rated])
    above = (grade[:, None] > np.arange(grades - 1)[None, :]).astype(float)
    seen = np.maximum(np.bincount(grade, minlength=grades), 1)
    share = (1 / np.sqrt(seen))[grade][:, None]
    share /= share.sum()
    steps = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, thresholds)]
    for step in range(1, rounds + 1):
        score = np.bincount(text, weights=weights[feature] * value, minlength=len(grade))
        error = (_sigmoid(score[:, None] - thresholds[None, :]) - above) * share
        slopes = np.bincount(feature, weights=error.sum(axis=1)[text] * value, minlength=len(weights)) + penalty * weights, -error.sum(axis=0)
        for x, slope, (mean, square) in zip((weights, thresholds), slopes, steps):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            x -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        thresholds.sort()
    return OrdinalModel(weights.astype(np.float32), thresholds)


def grade_of(quality: Column, toxic: Column) -> Column:
    """Grade of a rating: 0 harmful, 1 poor, 2 good; null if neither says anything."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality.isNotNull(), 2)


def fit_on_ratings(documents: DataFrame, ratings: DataFrame, sample: int = RATED_SAMPLE, id_column: str = "doc_id", text: str = "text") -> OrdinalModel:
    """Fit on at most `sample` graded documents (columns id_column and grade), those with the smallest hashed id."""
    chosen = (
        ratings.where(F.col("grade").isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("_id")).agg(F.min("grade").alias("_grade"))
        .orderBy(F.xxhash64("_id"), "_id").limit(sample)
    )
    # The sample's row number is bounded by the parameter, so it may be broadcast.
    rows = documents.select(F.col(id_column).alias("_doc"), F.col(text).cast("string").alias("_text")).join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
    packed = rows.mapInArrow(_pack_features, "grade int, feature binary, value binary")
    return fit([(r["grade"], bytes(r["feature"]), bytes(r["value"])) for r in packed.collect()])


def score_documents(df: DataFrame, model: OrdinalModel, wanted: int = GRADES - 1, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Expected grade and P(grade >= wanted) of every whole text: id_column, expected_grade, tail_probability.

    A null text counts as empty.  Repeated rows each give a row; other columns are left out.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)
    rows = df.select(F.col(id_column), F.col(text).cast("string").alias("_text"))
    schema = T.StructType([rows.schema[0], T.StructField("expected_grade", T.DoubleType()), T.StructField("tail_probability", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for piece in pieces(batches, "_text", FEATURE_BYTES):
            at, feature, value = features(piece.column(1))
            tails = model.tails(np.bincount(at, weights=model.weights[feature] * value, minlength=piece.num_rows))
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(tails.sum(axis=1)), pa.array(tails[:, wanted - 1])], names=schema.names)

    return rows.mapInArrow(score, schema)


def keep_good(documents: DataFrame, ratings: DataFrame, least: float = KEEP_PROBABILITY, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose probability of the best grade is at least `least`, with their columns."""
    packed = documents.select(F.struct("*").alias("_row"), F.col(text).cast("string").alias("_text"))
    scored = score_documents(packed, fit_on_ratings(documents, ratings, id_column=id_column, text=text), id_column="_row", text="_text")
    return scored.where(F.col("tail_probability") >= least).select("_row.*")


def ratings_of(labels: DataFrame) -> DataFrame:
    """Graded ratings of a label table with the columns doc_id, quality and toxic."""
    return labels.select("doc_id", grade_of(F.col("quality"), F.col("toxic")).alias("grade"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, its probability of being good, and whether to keep it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_on_ratings(documents, ratings_of(spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return score_documents(documents, model).withColumn("keep", F.col("tail_probability") >= KEEP_PROBABILITY)
