"""Benchmark passages in documents against a search of every window at every position."""

from __future__ import annotations

import random
import re

from cytocohort.llm import decontamination


def fold(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size=13):
    words, hit, found = fold(text), set(), set()
    for item, passage in items:
        own = fold(passage)
        for s in range(max(len(own) - size + 1, 1) if own else 0):
            window = own[s : s + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_equals_search_of_every_position(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "É", "é", "A1", "a1", "zoo", "x"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 2, 5, 13, 14, 40, 20])] + [(9, None), (10, "..."), (11, "unseen"), (4, "the of"), (None, "the")]
    texts = [None, "", "?!", "É the the", *[", ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(30)]]
    texts += ["x. " * 30 + items[5][1].upper().replace("É", "é") + " end", items[5][1], "zoo " * 3 + items[4][1], "so " * 20_000 + items[6][1]]
    rows = [(i if i != 7 else None, t, 5) for i, t in enumerate(texts)] + [(3, texts[3], 5)]
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string, n_hit int"), spark.createDataFrame(items, "item_id long, text string")
    got = sorted((str(r["id"]), r["n_words"], r["n_hit"], r["items"]) for r in decontamination.find_items(docs, bench).collect())
    known = [x for x in items if x[0] is not None]
    assert got == sorted((str(i), *expected(t, known)) for i, t, _ in rows)
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    clean = [i for i, t, _ in rows if not (e := expected(t, known))[1] or 20 * e[1] < e[0]]
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(map(str, clean))


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in decontamination.find_items(docs, bench).collect()] == [0]
    assert decontamination.find_items(docs.limit(0), bench).collect() == []
