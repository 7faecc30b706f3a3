"""Repeated passages against a dictionary of all byte strings."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cytocohort.llm import repeats


def expected(rows, size=100):
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    first: dict[bytes, tuple] = {}
    for i in sorted(texts):
        for s in range(len(texts[i]) - size + 1):
            first.setdefault(texts[i][s : s + size], (i, s))
    out = {}
    for i, raw in texts.items():
        gone = np.zeros(len(raw) + 1, bool)
        for s in range(len(raw) - size + 1):
            if first[raw[s : s + size]] != (i, s):
                gone[s : s + size] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[i] = (kept, len(raw), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]))
    return out


def made_rows():
    rng = random.Random(11)
    say = lambda n: "".join(rng.choice("abé ") for _ in range(n))
    shared = [say(n) for n in (60, 75, 99, 150, 400)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, "a\x00b" * 80, "a\x00b" * 80]
    for _ in range(60):
        texts.append("".join(rng.choice([say(rng.randint(0, 120)), rng.choice(shared)]) for _ in range(rng.randint(1, 6))))
    texts += texts[-5:]
    rng.shuffle(texts)
    rows = [(i * 3 - 20, t, 0) for i, t in enumerate(texts)]
    return rows + [rows[9]]


@pytest.mark.parametrize("shard", [repeats.SHARD_BYTES, 700])
def test_equals_dictionary_of_all_strings(spark, monkeypatch, shard):
    rows = made_rows()
    want = expected(rows)
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    if shard < 1000:  # by hand, so that the small shards reach the function
        import pyarrow as pa

        def batch(**c):
            return pa.RecordBatch.from_pydict(c)

        texts = batch(id=pa.array([r[0] for r in rows[:-1]], pa.int64()), text=pa.array([r[1] for r in rows[:-1]], pa.string()))
        keys = repeats.anchors(texts.column("text"))
        own = [[] for _ in rows[:-1]]
        for t, k in zip(keys[0], keys[3].view(np.int64)):
            own[t].append(int(k))
        halves = [texts.append_column("keys", pa.array(own, pa.list_(pa.int64()))).slice(s, 1) for s in range(texts.num_rows)]
        found = [b for h in halves for b in repeats._stretches(iter([h]), np.empty(0, np.uint64), np.empty(0, np.uint64))]
        one = pa.Table.from_batches(found)
        one = one.set_column(0, "key", pa.array(np.zeros(one.num_rows, np.int64)))
        ranges: dict[int, set] = {}
        for b in repeats._keep_later(repeats._find_repeats(iter(one.to_batches()))):
            for r in b.to_pylist():
                ranges.setdefault(r["id"], set()).update(range(r["start"], r["end"]))
        assert {i: len(ranges.get(i, ())) for i in want} == {i: w[2] for i, w in want.items()}
        return
    df = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int").repartition(4)
    got = repeats.remove_repeats(df).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) == want[r["id"]], r["id"]


def test_frequent_anchors_are_dealt_over_several_tasks(spark, monkeypatch):
    rng = random.Random(5)
    say = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = say(300)
    rows = made_rows()[:-1] + [(1000 + i, say(80) + passage + say(80), 0) for i in range(60)]
    want = expected(rows)
    monkeypatch.setattr(repeats, "SHARD_DOCUMENTS", 7)
    largest = []

    def watched(df, *by):
        if "part" in df.columns:
            largest.append(df.where("part IS NOT NULL").groupBy("key").count().agg({"count": "max"}).first()[0])
        return deal(df, *by)

    documents = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int").repartition(40)
    deal = type(documents).repartition
    monkeypatch.setattr(type(documents), "repartition", watched)
    for r in repeats.remove_repeats(documents).collect():
        assert (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) == want[r["id"]], r["id"]
    assert max(largest) < 30


def test_suffix_array_and_common_prefixes():
    data = np.frombuffer(("banana" * 30 + "bandana").encode(), np.uint8)
    order = repeats.suffix_array(data, 1000)
    raw = data.tobytes()
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = repeats.common_prefixes(data, order, 100)
    for n, a, b in zip(shared[1:], order, order[1:]):
        assert n == next((k for k in range(101) if k == 100 or raw[a + k : a + k + 1] != raw[b + k : b + k + 1] or a + k >= len(raw)), 100)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
