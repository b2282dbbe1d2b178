"""Conversation repair against a plain search. All turns are made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import itertools
import random
import re

from tripscope.llm import conversations


def plain_repair(signature: str) -> tuple[int, str]:
    """The cheapest edits by trying all of them, with up to three inserted turns in a row."""
    @functools.cache
    def best(at: int, made: str, inserts: int) -> tuple[int, str]:
        ways = [(0, "")] if at == len(signature) and made in ("", "a") else []
        due = {"": "u", "s": "u", "u": "a", "a": "u"}[made]
        if inserts < 3:
            cost, rest = best(at, due, inserts + 1)
            ways.append((cost + 2, "I" + rest))
        if at < len(signature):
            letter = signature[at]
            cost, rest = best(at + 1, made, 0)
            ways.append((cost + 3, "D" + rest))
            if letter != "x":
                cost, rest = best(at + 1, due, 0)
                ways.append((cost + 2 + letter.isupper(), "R" + rest))
                for role in {due, "s"} if not made else {due}:
                    if letter.lower() == role:
                        cost, rest = best(at + 1, role, 0)
                        ways.append((cost + letter.isupper(), "K" + rest))
        return min(ways, default=(999, ""))
    return best(0, "", 0)


def test_cheapest_repairs_equal_a_full_search():
    every = ["".join(letters) for n in range(5) for letters in itertools.product("suaoSAx", repeat=n)]
    chance = random.Random(5)
    every += ["".join(chance.choices("suaUAox", k=chance.randint(5, 12))) for _ in range(300)]
    got = {s: (cost, audit) for s, cost, audit in conversations.cheapest_repairs(sorted(every, key=lambda s: s[::-1]))}
    assert got == {s: plain_repair(s) for s in every}


def test_common_endings_are_worked_out_once(monkeypatch):
    made = []
    monkeypatch.setattr(conversations, "node_before", lambda letter, node, own=conversations.node_before: made.append(letter) or own(letter, node))
    list(conversations.cheapest_repairs(["sua" + "ua" * 50, "ua" + "ua" * 50, "xa" + "ua" * 50]))
    assert len(made) == 103 + 0 + 1


def _run(spark, rows, columns="conv_id long, turn long, role string, text string"):
    turns = spark.createDataFrame(rows, columns)
    faults = conversations.conversation_faults(turns)
    return turns, faults, {r.conv_id: r.asDict() for r in faults.collect()}


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", 9), (1, 1, "user", "Hi there!", 9), (1, 2, "assistant", "Hello.", 9),
        (2, 3, "assistant", "Yes.", 9), (2, 5, "assistant", "Yes.", 9), (2, 5, "user", " \t\x0b", 9), (2, 9, "user", "Go on. ", 9),
        (3, None, "user", None, 9), (3, None, None, "What. \n", 9),
        (None, 1, "user", "No id?\n\t", 9), (None, 2, "assistant", "é .", 9),
        (4, 1, "user", "", 9), (5, 1, "user", "Wait, ", 9)]
    turns, faults, got = _run(spark, rows, "conv_id long, turn long, role string, text string, audit int")
    assert got[1] == {"conv_id": 1, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "KKK"}
    # Turn 5: the assistant comes before the user.
    assert got[2] == {"conv_id": 2, "gaps": 4, "blank": 1, "duplicate": 1, "truncated": 0, "illegal": 2, "cost": 10, "audit": "IKDDKI"}
    assert got[3] == {"conv_id": 3, "gaps": 0, "blank": 1, "duplicate": 0, "truncated": 0, "illegal": 1, "cost": 6, "audit": "DD"}
    # Cut off: as cheap to keep with an answer as to delete.
    assert got[5] == {"conv_id": 5, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 1, "illegal": 0, "cost": 3, "audit": "D"}
    assert got[None]["audit"] == "KK" and got[None]["cost"] == 0
    assert (got[4]["audit"], got[4]["cost"]) == ("D", 3)
    repaired = conversations.repaired_conversations(turns, faults)
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts[2] == ["user:", "assistant:Yes.", "user:Go on. ", "assistant:"]
    assert texts[1] == ["system:Be kind.", "user:Hi there!", "assistant:Hello."] and not {3, 4, 5} & set(texts)
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_long_and_random_conversations_become_well_formed(spark):
    chance = random.Random(3)
    rows = [(7, n, chance.choice(["user", "assistant", "system", "tool", ""]), chance.choice(["A.", "B", "", f"{n}."])) for n in range(20_000)]
    rows += [(c, n, chance.choice(["user", "assistant", "system"]), f"{n}.") for c in range(10, 300) for n in range(c % 7)]
    turns, faults, got = _run(spark, rows)
    texts = {}
    for r in sorted(conversations.repaired_conversations(turns, faults).collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(r.role[0])
    assert len(got) == len({r[0] for r in rows})
    assert all(re.fullmatch("s?(ua)+", "".join(t)) for t in texts.values())
    assert _run(spark, [])[2] == {}
