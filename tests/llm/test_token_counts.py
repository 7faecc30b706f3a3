"""Token counts equal those of the tokenizer library on awkward texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from cytocohort.llm import token_counts
from cytocohort.llm.words import split_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Texts made up for the test: spaces at either end, control strings, marks and mixed scripts.
TEXTS = [
    None, "", " ", "   ", "a", " a", "  a", "a ", "a  b", "the cat sat on the mat", "one\ntwo  three\n\n four ",
    "<s> ok </s>", "▁x ▁", "你好 world \U0001f600", "x" * 5000, "the " * 3000, "\x00 a\tb", "été  ü",
]


def test_counts_equal_the_library(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)] + [(4, "a", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(tuple(r) for r in token_counts.count_tokens(df, PATH, frequent_words=5).collect())
    model = token_counts._model(PATH)
    want = sorted((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t, _ in rows)
    assert got == want


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(df, PATH).collect() == []


def test_documents_equal_the_library(spark, sf001):
    model = token_counts._model(PATH)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = token_counts.document_token_counts(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r["n_tokens"] == len(model.encode(texts[r["doc_id"]] or "")), r
        assert r["over_limit"] == (r["n_tokens"] > 4096)


@pytest.mark.parametrize("fold", [True, False])
def test_equal_words_share_a_hash_wherever_they_stand(fold):
    words = split_words(pa.array([" Ab  cd", None, "cd\nab", "", "dc ab"]), fold_case=fold)
    texts = [bytes(words.data[s:e]) for s, e in zip(words.start, words.end)]
    assert texts == [b"Ab", b"cd", b"cd", b"ab", b"dc", b"ab"]
    assert words.text.tolist() == [0, 0, 2, 2, 4, 4]
    assert len(np.unique(words.key)) == (3 if fold else 4)
