"""Conversation repair against an exhaustive search, on turns made up for these tests."""

import hashlib
import random
from functools import lru_cache

from talentgrid.llm import turn_repair
from talentgrid.llm.turn_repair import FOLLOWS, Conversation, repair_reports, repair_turns

TURNS = "conv_id long, turn int, role string, text string, cost string"


def cheapest(signs):
    """(cost, edits) of the best repair, built from the end instead of from the start."""

    @lru_cache(None)
    def rest(i, before, inserted):
        found = [(0, "")] if i == len(signs) and before in ("", "a") else []

        def add(more, edit, tail):
            if tail is not None:
                found.append((more + tail[0], edit + tail[1]))

        for role in "ua":
            if inserted < 2 and before + role in FOLLOWS:
                add(2, "I", rest(i, role, inserted + 1))
        if i < len(signs):
            sign, cut = signs[i].lower(), int(signs[i] in "SUA_")
            add(3, "D", rest(i + 1, before, 0))
            if sign != "x":
                if sign in "sua" and before + sign in FOLLOWS:
                    add(cut, "K", rest(i + 1, sign, 0))
                for role in "ua":
                    if before + role in FOLLOWS:
                        add(cut + 2, "R", rest(i + 1, role, 0))
        return min(found, default=None)

    return rest(0, "", 0)


def repaired(signs):
    conversation, edits = Conversation(), []
    for sign in signs:
        edits += conversation.add(sign, {"s": "system", "u": "user", "a": "assistant"}.get(sign.lower(), "tool"), "t")
    edits += conversation.finish()
    return conversation.cost, edits


def test_lightest_repair_of_random_conversations(monkeypatch):
    rng = random.Random(3)
    for block in (256, 3, 1):
        monkeypatch.setattr(turn_repair, "BLOCK", block)
        for _ in range(500):
            signs = "".join(rng.choice("suaSUAx-_uaua") for _ in range(rng.randrange(10)))
            cost, edits = repaired(signs)
            assert (cost, "".join(e for e, _, _ in edits)) == cheapest(signs), signs
            roles = "".join(role[0] for edit, role, _ in edits if edit != "D")
            assert roles.removeprefix("s") == "ua" * (len(roles) // 2)


def test_long_conversation_is_written_as_it_is_read():
    conversation, written = Conversation(), 0
    for i in range(20_000):
        written += len(list(conversation.add("ua"[i % 2], "user", "t")))
    assert written > 19_000
    assert len(list(conversation.finish())) == 20_000 - written and conversation.cost == 0


def test_reports_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi?", "x"), (1, 1, "assistant", "Yes.", "x"),
            (2, 3, "user", "One.", "x"), (2, 3, "user", "One.", "x"), (2, 6, "user", " \t", "x"), (2, None, "system", "Be kind!", "x"),
            (3, 0, None, None, None), (4, 2, "tool", "cut off", "x"), (None, 0, "user", "a.", "x")]
    turns = spark.createDataFrame(rows, TURNS)
    got = {r.conv_id: r for r in repair_reports(turns).collect()}
    facts = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert facts == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 0, 2, 8, "KKDDI"), 3: (0, 1, 0, 0, 0, 3, "D"),
                     4: (0, 0, 0, 1, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI")}
    left = {}
    for r in repair_turns(turns).orderBy("conv_id", "place").collect():
        left.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert left == {None: ["user:a.", "assistant:"], 1: ["user:Hi?", "assistant:Yes."],
                    2: ["system:Be kind!", "user:One.", "assistant:"]}
    for conv_id, r in got.items():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(left.get(conv_id, [])).encode()).hexdigest()
    assert repair_reports(turns.limit(0)).count() == repair_turns(turns.limit(0)).count() == 0
