"""Spans of personal data against Python's matcher.  All addresses, numbers and secrets are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from cytocohort.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")), "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), rank, m.end(), kind))
    return [(k, s, e) for s, _, e, k in sorted(found)]


TEXTS = [
    None, "", "a@b.c_d@e.f.g@h.i", "\U0001f600 x@y.zz\x01 1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255", "+1 (968) 555-9369, +12 3 +49 30 1234 5678-",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111", "a@b@c.de " * 700, "a" * 50_000, "1" * 50_000, "a." * 30_000 + "@x.y", "+1" * 9_000,
    "x@" + "a." * 20_000 + "b", "9.9.9.9" * 3_000,
]


def test_base_spans_equal_plain_patterns(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    got = df.select("id", personal_data._ordered(personal_data.base_spans(F.coalesce("text", F.lit("")))).alias("s")).collect()
    for r in got:
        assert [(s["kind"], s["start"], s["end"]) for s in r["s"]] == expected(TEXTS[r["id"]]), TEXTS[r["id"]][:50]


def test_documents(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = personal_data.document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    keys = found = 0
    for r in rows:
        spans = [(k, int(s), int(e)) for k, s, e in (x.split(":") for x in r["spans"].split(",") if x)]
        base = expected(texts[r["doc_id"]])
        assert [s for s in spans if s[0] in PLAIN] == base
        for m in re.finditer(r'token = "[0-9a-f]+"', texts[r["doc_id"]] or ""):
            keys += 1
            found += any(s <= m.start() and m.end() <= e for _, s, e in spans)
    assert found >= 0.95 * keys


def test_redacted_documents_keep_their_columns(spark):
    rows = [(i, t, "b") for i, t in enumerate(["mail x@y.zz now, +1 (968) 555-9369", None, "clean", "clean"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, base string")
    got = personal_data.redact(df)
    assert got.columns == df.columns
    assert sorted(map(tuple, got.collect()), key=str) == [(0, "mail [email] now, [phone]", "b"), (1, None, "b"), (2, "clean", "b"), (3, "clean", "b")]
    assert personal_data.redact(df.limit(0)).collect() == []


def test_one_secret_among_few_rows(spark):
    """Each made-up secret is found, however few rows there are to learn from."""
    secrets = ["AKIA" + "ABCDEFGH12345678", 'token = "0123456789abcdef"', "password=hunter2hunter2"]
    rows = [(i, f"see {s} here") for i, s in enumerate(secrets)] + [(i, f"clean text number {i}") for i in range(3, 10)]
    got = {r["doc_id"]: r["text"] for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(s not in got[i] and got[i].startswith("see [") for i, s in enumerate(secrets))
    assert all(got[i] == t for i, t in rows[3:])


def test_selector_learns_from_every_document(spark, monkeypatch):
    """Made-up codes in 4,500 documents: each one counts in the training table."""
    tables = []
    monkeypatch.setattr(personal_data, "stage", lambda df, label: tables.append(df) or df)
    personal_data.fit_selector(spark.range(4500).select(F.col("id").alias("doc_id"), F.lit("see code ab12345xyz here").alias("text")))
    assert tables[0].agg(F.sum("weight")).first()[0] == 4500
