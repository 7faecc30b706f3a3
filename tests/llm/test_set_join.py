"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from cytocohort.llm import set_join


def expected(rows):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    low = {i: i for i in sets}

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[:x]:
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and sets[i]:
                a, b = sorted((root(i), root(j)))
                low[b] = a
    return sorted((i, len(sets[i]), root(i)) for i, *_ in rows)


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "one two", "one two three four five", "ONE two\tthree four  five", "É é", "é é"]
    line = " ".join(rng.choice("abcdefgh") for _ in range(20))
    for _ in range(12):
        original = [rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(rng.randint(8, 90))]
        for copy in range(rng.choice([1, 2, 12])):
            own = list(original)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = "edit" + str(rng.randint(0, 3))
            texts.append((line + " " if copy % 2 else "") + " ".join(own))
    texts.append("long " * 30_000)
    rows = [(i, t, 9) for i, t in enumerate(rng.sample(texts, len(texts)))]
    rows += [rows[5], rows[5], rows[20]]
    df = spark.createDataFrame(rows, "doc_id long, text string, n int")
    got = sorted((r["id"], r["n_shingles"], r["component_id"]) for r in set_join.similar_groups(df).collect())
    assert got == expected(rows)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, n int")
    assert set_join.keep_one_of_each(df).collect() == []


def test_more_partitions_than_texts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.createDataFrame([(3, "a b", 1), (2, "A  b", 1), (1, "c", 1), (None, "a b", 1)], "doc_id long, text string, _copy int")
    assert sorted(r["doc_id"] or 0 for r in set_join.keep_one_of_each(df).collect()) == [0, 1, 2]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_document_groups(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in set_join.document_groups(spark, sf0001).collect())
    assert got == expected(rows)
