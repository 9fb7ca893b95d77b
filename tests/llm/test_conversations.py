"""Conversation repair on made-up turns, against trying every edit."""

import random

import direct
import pytest

from brindle.llm import conversations

KIND = "conv long, turn long, role string, text string"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits", "sha256"]


@pytest.fixture(scope="module")
def turns():
    """Short conversations with every fault, missing numbers, unknown roles."""
    rng = random.Random(4)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", ""]
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", "é…", "Fine.\n\t"]
    return [(conv, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts))
            for conv in range(150) for _ in range(rng.randint(1, 6))]


def test_report_equals_trying_every_edit(spark, turns):
    got = conversations.repair_report(spark.createDataFrame(turns, KIND), "conv", "turn", "role", "text").collect()
    wanted = {conv: direct.repair([t[1:] for t in turns if t[0] == conv]) for conv in {t[0] for t in turns}}
    assert {r.conversation: tuple(r[c] for c in COUNTS) for r in got} == wanted


def test_repaired_turns_are_in_order(spark, turns):
    got = conversations.repaired_turns(spark.createDataFrame(turns, KIND), "conv", "turn", "role", "text").collect()
    for conv in {r.conversation for r in got}:
        rows = sorted((r.place, r.role) for r in got if r.conversation == conv)
        assert [place for place, _ in rows] == list(range(len(rows)))
        rest = "".join(role[0] for _, role in rows).removeprefix("s")
        assert rest == "ua" * (len(rest) // 2) and rest


def test_odd_conversations(spark):
    df = spark.createDataFrame([(None, 1, None, None), (None, 2, "user", "Hi."), (3, None, None, "x"), (3, None, None, "x")], KIND)
    got = {r.conversation: r for r in conversations.repair_report(df, "conv", "turn", "role", "text").collect()}
    assert got[None].edits == "DKI" and got[None].cost == 7 and got[None].gaps == 0
    assert (got[3].truncated, got[3].duplicate, got[3].edits) == (1, 1, "DD")
    assert conversations.repair_report(df.limit(0), "conv", "turn", "role", "text").count() == 0


def test_a_giant_conversation_keeps_its_choices_on_disk(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_IN_MEMORY", 50)
    giant = conversations._Conversation(1)
    roles = [("user", "assistant")[k % 2] for k in range(1001)]
    for k in reversed(range(1001)):
        giant.look_back(roles[k][0], 0, k)
    edits = [edit for k in range(1001) for edit, _, _ in giant.go_on(roles[k], "x.")] + [e for e, _, _ in giant.finish()]
    assert "".join(edits) == "K" * 1001 + "I" and giant.cost == 3 and giant.gaps == 0
