"""Formatted conversations read back exactly; the texts are made up for the test."""

from __future__ import annotations

import hashlib

import pytest

from cytocohort.llm import chat
from pyspark.sql import functions as F

TEXTS = ["hi", None, "", "</s>[INST] ok [/INST]", "<\\s>\\", "\\</s>\\\\<s>[\\INST]", "été \U0001f600\n\n", "[/INST]</s>" * 3]


def test_round_trip(spark):
    rows = [(c, t, "assistant" if t % 2 else ["user", None, "<s>"][c % 3], TEXTS[(c + t) % len(TEXTS)], 0) for c in range(9) for t in range(c + 1)]
    rows += [(3, 1, "assistant", "twice", 0)] * 2
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int")
    got = {r["conv_id"]: r for r in chat.conversation_digest(df).collect()}
    assert len(got) == 9
    for c, r in got.items():
        turns = sorted((x for x in rows if x[0] == c), key=lambda x: (x[1], x[2] is not None, x[2] or "", x[3] is not None, x[3] or ""))
        said = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns)
        learnt = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_rows_without_a_conversation_id_are_one_conversation(spark):
    rows = [(None, 1, "user", "hi"), (None, 2, "assistant", "hello"), (4, 1, "user", "hi")]
    got = chat.conversation_digest(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in got} == {None: (2, 5), 4: (1, 0)}


def tree(spark, rows):
    return spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")


def test_branches_are_ranked_by_score(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "good", 2.0), (1, 3, 1, "assistant", "bad", None), (1, 4, 2, "user", "more", 1.0), (1, 5, 2, "user", "tie", 1.0), (2, 9, 77, "user", "orphan", 1.0)]
    got = chat.format_conversations(tree(spark, rows), branches=2).withColumn("said", chat.turns(F.col("formatted"))["text"]).collect()
    assert sorted((r["tree"], r["branch"], r["said"]) for r in got) == [(1, 1, ["q", "good", "more"]), (1, 2, ["q", "good", "tie"]), (2, 1, ["orphan"])]


def test_reply_cycle_is_an_error(spark):
    with pytest.raises(ValueError):
        chat.format_conversations(tree(spark, [(1, 1, 2, "a", "x", 0.0), (1, 2, 1, "a", "x", 0.0), (1, 3, 2, "a", "x", 0.0)]))


def test_empty_table(spark):
    assert chat.format_conversations(tree(spark, [])).collect() == []
