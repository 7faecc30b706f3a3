"""Held-out accuracy of the ordinal quality model."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from cytocohort.llm import quality


def test_held_out_documents(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    documents = spark.read.parquet(f"{root}/documents.parquet").withColumn("grade", F.lit("mine"))
    ratings = quality.ratings_of(spark.read.parquet(f"{root}/labels.parquet")).cache()
    model = quality.fit_on_ratings(documents, ratings.where("doc_id % 5 > 0"))
    scored = quality.score_documents(documents, model).join(ratings.where("doc_id % 5 = 0"), "doc_id").collect()
    kept = {g: [r["tail_probability"] >= quality.KEEP_PROBABILITY for r in scored if r["grade"] == g] for g in (0, 1, 2)}
    assert sum(kept[2]) > 0.97 * len(kept[2])
    assert sum(kept[0]) + sum(kept[1]) < 0.3 * (len(kept[0]) + len(kept[1]))


def test_odd_rows(spark):
    texts = [None, "", "word", "word " * 40_000, "twice", "twice"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, expected_grade string")
    ratings = spark.createDataFrame([(0, 1), (2, 2), (2, None), (None, 1), (99, 0)], "doc_id long, grade int")
    kept = quality.keep_good(df, ratings, least=0.0)
    assert kept.columns == df.columns and kept.count() == len(texts)
    nothing = quality.score_documents(df, quality.fit([])).collect()
    assert len({r["expected_grade"] for r in nothing}) == 1
    assert quality.keep_good(df.limit(0), ratings.limit(0)).collect() == []


def test_features_are_found_in_small_pieces(monkeypatch):
    sizes, features = [], quality.features
    monkeypatch.setattr(quality, "features", lambda column: sizes.append(column.nbytes) or features(column))
    batch = pa.record_batch({"_grade": pa.array([1] * 40, pa.int32()), "_text": ["some words " * 10_000] * 40})
    assert sum(b.num_rows for b in quality._pack_features(iter([batch]))) == 40
    assert max(sizes) < 1.1 * (1 << 20)
