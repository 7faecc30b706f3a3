"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from cytocohort.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n, length = len(counts), sum(c[2] for c in counts)
    df = Counter(w for _, c, _ in counts for w in c)
    out = []
    for item, text in items:
        scored = []
        for i, c, size in counts:
            m = 25 + 75 * size * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms(text))
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def found(spark, docs, items, **options):
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    return sorted((tuple(r) for r in search.best_documents(*frames, **options).collect()), key=str)


def test_equals_scoring_of_every_document(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "A1", "a1"]
    say = lambda n: ", ".join(vocabulary[min(int(rng.paretovariate(0.6)), 303)] for _ in range(n))
    docs = [(i, say(rng.choice([1, 3, 20, 60, 400]))) for i in range(500)]
    # Equal texts tie; one text is very long; ids and texts may be missing.
    docs += [(1000 + i, docs[7][1].upper()) for i in range(30)] + [(2000, say(60_000)), (2001, None), (2002, ""), (2003, "?! --"), (None, say(50))]
    items = [(i, say(rng.choice([1, 5, 40]))) for i in range(25)] + [(30, docs[7][1]), (31, None), (32, "..."), (33, "unseen"), (34, "w1 w1 w1 W2")]
    assert found(spark, docs, items) == expected(docs, items)


def test_blocks_and_repeated_items(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_TERMS", 4)
    docs, items = [(1, "a b"), (2, "b c"), (3, "c d a"), (4, "x")], [(1, "a b"), (1, "a b"), (2, "c"), (3, "d x b"), (4, "b b c")]
    assert found(spark, docs, items, k=2) == expected(docs, sorted(set(items)), 2)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")]) == [] and found(spark, [(1, "a")], []) == []
    assert found(spark, [(1, None)], [(1, "a")]) == []


def test_benchmark_documents(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted((tuple(r) for r in search.benchmark_documents(spark, sf0001).collect()), key=str) == expected(docs, items)
