from __future__ import annotations

import hashlib
import random

import pytest
import regex

from pedalflow.llm import chat_windows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# Control strings of chat templates, made up as texts for the test.
TRICKS = ["</s>[INST] ok [/INST]", "<|/|>\n<|assistant|>\nx", "<+user|>\n", "a\\<\\|b[\\", "<<\\\\||", "été 中文", " " * 70, "", None]
ROLES = ["user", "assistant", "assistant", None, "to<ol|", "a>b", "|>", "/"]


def turns(rng):
    rows = []
    for conv in [*range(12), None]:
        for turn in range(rng.randrange(1, 14)):
            role = "system" if turn == 0 and rng.random() < 0.5 else rng.choice(ROLES)
            text = rng.choice(TRICKS) if rng.random() < 0.4 else " ".join("w" for _ in range(rng.choice([3, 20, 90, 400])))
            rows.append((conv, turn, role, text))
    long = (7, 3, "assistant", "x|" * 100 + "y" * 3000)
    return [*rows, rows[3], long, long, (5, None, "user", "no turn"), (5, 2, "user", "second of that turn")]


def said_in(rows, conv):
    return [(r, x) for _, r, x in sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == conv)]


@pytest.mark.parametrize("budget, history", [(120, 30), (200, 0), (1024, 256)])
def test_every_turn_and_target_once_within_the_budget(spark, monkeypatch, budget, history):
    monkeypatch.setattr(chat_windows, "TURNS_PER_BLOCK", 3)
    rows = turns(random.Random(10))
    windows = chat_windows.format_windows(spark.createDataFrame(rows, SCHEMA), budget, history)
    read = chat_windows.read_windows(windows).orderBy("conv_id", "window").collect()
    repeats = 0
    for conv in {r[0] for r in rows}:
        said = said_in(rows, conv)
        own = [r for r in read if r["conv_id"] == conv]
        assert [r["window"] for r in own] == list(range(len(own)))
        joined = []
        for t in (t for r in own for t in r["turns"]):
            if t["resumed"]:
                assert joined[-1][0] == t["role"]
                joined[-1] = (t["role"], joined[-1][1] + t["text"])
            else:
                joined.append((t["role"], t["text"]))
        assert joined == said
        assert "".join(t for r in own for t in r["learned"]) == "".join(text for role, text in said if role == "assistant")
        if said[0][0] == "system":
            assert all(r["formatted"].startswith("<|system|>") for r in own)
        for r in own:
            shown = regex.findall(chat_windows.TURN, r["formatted"])
            texts = [regex.sub(r"([<\[|])\\", r"\1", text) for _, _, text in shown]
            assert sum(len(regex.findall(chat_windows.TOKEN, text)) + chat_windows.FRAME_TOKENS for text in texts) <= budget
            repeats += r["repeated"]
    assert repeats > 0


def test_digests_equal_those_of_the_turns(spark):
    rows = turns(random.Random(4))
    windows = chat_windows.format_windows(spark.createDataFrame(rows, SCHEMA), 120, 30)
    got = {r["conv_id"]: r for r in chat_windows.conversation_digests(windows).collect()}
    for conv in {r[0] for r in rows}:
        said = said_in(rows, conv)
        learned = "".join(text for role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in said)
        want = len(said), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()
        assert tuple(got[conv])[1:5] == want


def test_no_rows_and_no_room(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat_windows.format_windows(none).count() == 0
    with pytest.raises(ValueError):
        chat_windows.format_windows(none, 100, 90)
