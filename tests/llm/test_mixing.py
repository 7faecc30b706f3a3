"""Targets of a mix, and how near the taken words come to them."""

from __future__ import annotations

import pytest

from cytocohort.llm import mixing


def shared_targets(sizes: list[int], weights=(5, 2, 1), most=3) -> list[float]:
    """Share step by step: cap what exceeds its limit, share the rest again."""
    weight = [weights[i % 3] for i in range(len(sizes))]
    capped: set[int] = set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in capped)
        open_weight = sum(w for i, w in enumerate(weight) if i not in capped)
        target = [most * s if i in capped else left * weight[i] / open_weight for i, s in enumerate(sizes)]
        over = {i for i, s in enumerate(sizes) if i not in capped and target[i] > most * s}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("sizes", [[10, 500, 90], [1, 1, 1, 900, 40, 0, 7], [5]])
def test_targets(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]
    df = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df).collect()}
    assert [got[n] for n in names] == pytest.approx(shared_targets(sizes))


def test_taken_words_come_near_their_target(spark):
    rows = [(i, ["b", "a", None, "Z"][min(i % 7, 3)], "w " * (i * 37 % 50)) for i in range(3000)] + [(5000, "empty", None), (5001, "empty", "")]
    rows += [rows[3]] * 4
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs, thresholds = mixing.plan_mix(df)
    taken = {r["source"]: r for r in thresholds.collect()}
    mixed = mixing.mix_documents(df.withColumn("size", mixing.F.lit("x"))).collect()
    assert {len(r) for r in mixed} == {5}
    for source, r in taken.items():
        words = sum(len(x["text"].split()) * x["n_copies"] for x in mixed if x["source"] == source)
        assert abs(words - r["target"]) <= 250, (source, words, r)
    assert max(r["n_copies"] for r in mixed) <= 3
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix_documents(df.withColumn("size", mixing.F.lit("x")).repartition(5)).collect()))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix_documents(df).collect() == []
