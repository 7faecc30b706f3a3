"""Phrases against counting every run of words in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cytocohort.llm import phrases


def expected(docs, k=2000, longest=3, least=10):
    n, seen = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            seen.update((lang, *words[i : i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    candidates = {p: a for p, a in seen.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and 100 * a >= 50 * seen[(p[0], *p[i:j])]}
    out = []
    for lang in n:
        rows = []
        for p, a in candidates.items():
            if p[0] == lang and p not in covered:
                cuts = [(10**6 * a * a // (seen[p[:c]] * seen[(lang, *p[c:])]), c) for c in range(2, len(p))]
                score, c = min(cuts)
                rows.append((-score, -a, " ".join(p[1:]).encode(), seen[p[:c]], seen[(lang, *p[c:])]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:k], 1)]
    return sorted(out)


def found(spark, docs, **options):
    return sorted(tuple(r) for r in phrases.collocations(spark.createDataFrame(docs, "text string, lang string"), **options).collect())


def corpus():
    rng = random.Random(11)
    words = ["the", "of", "New", "york", "É", "é", "city", "zoo", "a-b", "it's", "x", "one", "two", "three", "four"]
    say = lambda n: "".join(rng.choice(words[: rng.randint(2, 15)]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!"]) for _ in range(n))
    docs = [(say(rng.randint(1, 80)), rng.choice(["en", "de", None, "und"])) for _ in range(150)]
    return docs + [("one two three four " * 40, "en"), ("New York City " * 12, "en"), ("go go go go " * 9, "fr"), (None, "en"), ("", "it"), ("...", "es"), ("alone", "pt"), (say(30_000), "en"), ("y" * 9000 + " z. ", "fr")] + [("y" * 9000 + " z", "fr")] * 12


@pytest.mark.parametrize("longest", [3, 4])
def test_equals_counting_every_run(spark, longest):
    docs = corpus()
    assert found(spark, docs, longest=longest) == expected(docs, longest=longest)


def test_few_ranked_words_and_dense_tiles(spark, monkeypatch):
    """Settings only decide how phrases are counted."""
    docs = corpus()[:160]
    for name, value in {"RANKED": 8, "TILE": 2, "DENSE": 5, "HELD": 500}.items():
        monkeypatch.setattr(phrases, name, value)
    rng = np.random.default_rng(1)
    row, column = (rng.integers(0, 12, 5000).astype(np.uint64) for _ in range(2))
    assert {(int(r), int(c)): int(n) for r, c, n in zip(*phrases.count_cells(row, column))} == Counter(zip(row.tolist(), column.tolist()))
    assert found(spark, docs, k=5) == expected(docs, k=5)


def test_empty_table(spark):
    assert found(spark, []) == [] and found(spark, [("a b", "en")]) == []


def test_document_phrases(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang").collect()]
    assert sorted(tuple(r) for r in phrases.document_phrases(spark, sf0001).collect()) == expected(docs)
