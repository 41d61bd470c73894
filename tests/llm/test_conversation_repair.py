"""Conversation repair against a search over all edits. All messages are made up for the tests."""

import hashlib
import itertools
import random

import pytest

from punctual.llm import conversation_repair as C

ROLES = ["user", "assistant", "system", " ", "tool"]


def cheapest(messages):
    """Cost, audit and checksum by trying every edit string, best first."""
    best = []

    def go(at, audit, cost, lines):
        if len(audit) > len(messages) + 4 or cost > 3 * len(messages) + 4:
            return
        if at == len(messages):
            sound = "".join(line[0][:1] for line in lines)
            body = sound[1:] if sound[:1] == "s" else sound
            if body == "ua" * (len(body) // 2) and (body or not sound):
                best.append((cost, audit, lines))
        else:
            role, text, fault = messages[at]
            go(at + 1, audit + "D", cost + 3, lines)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                go(at + 1, audit + "K", cost + extra, [*lines, (role, text)])
                for new in ("user", "assistant"):
                    go(at + 1, audit + "R", cost + 2 + extra, [*lines, (new, text)])
        if audit[-2:] != "II":
            for new in ("user", "assistant"):
                go(at, audit + "I", cost + 2, [*lines, (new, "")])

    go(0, "", 0, [])
    cost, audit, lines = min(best, key=lambda x: x[:2])
    return cost, audit, hashlib.sha256("\n".join(map(":".join, lines)).encode()).hexdigest()


@pytest.mark.parametrize("modulus, settle", [((1 << 61) - 1, 1 << 16), (1, 1 << 16), (3, 8)])
def test_cheapest_repair_matches_a_full_search(monkeypatch, modulus, settle):
    """Also with hashes that collide all the time, and with audits settled after every few messages."""
    monkeypatch.setattr(C.Repairs, "SETTLE_NODES", settle)
    rng = random.Random(5)
    for _ in range(60):
        messages = [(rng.choice(ROLES), rng.choice("xyz"), rng.choice([None, None, "blank", "truncated"])) for _ in range(rng.randint(0, 4))]
        repairs = C.Repairs(modulus)
        for role, text, fault in messages:
            repairs.message(role, text, fault == "blank", fault == "truncated")
        assert repairs.result() == cheapest(messages), messages


def test_long_conversation_keeps_little():
    repairs = C.Repairs()
    for turn in range(60_000):
        repairs.message("ua"[turn % 2], "x.", False, False)
    cost, audit, _ = repairs.result()
    assert (cost, audit) == (0, "K" * 60_000)
    assert len(repairs._audits) < 2 * C.Repairs.SETTLE_NODES


ROWS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Yes"), (1, None, "user", "First?"),
        (2, 3, "assistant", " \t"), (2, 5, None, None), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."),
        (3, 1, "user", "A!"), (3, 2, "assistant", "B \n"), (3, 3, "user", "C?"), (4, None, "tool", "x" * 200_000)]


def faults_and_repair(rows):
    seen, out = set(), []
    for _, _, role, text in rows:
        bare = text.rstrip(C.WHITE)
        out.append((role, text, "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None))
        seen.add((role, text))
    turns = sorted(r[1] for r in rows if r[1] is not None)
    letters = [r[0][:1] for r in out]
    return {"gaps": turns[-1] - turns[0] + 1 - len(set(turns)) if turns else 0, **{f: sum(o[2] == f for o in out) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in C.SOUND_NEIGHBOURS for a, b in itertools.pairwise(letters)),
            **dict(zip(("cost", "audit", "repaired_sha256"), cheapest(out)))}


def test_conversations_with_odd_rows(spark):
    rows = spark.createDataFrame([(*r, "extra", 1) for r in ROWS], "conv_id long, turn long, role string, text string, fault string, message int")
    audits = C.audit_conversations(rows)
    got = {r["conv_id"]: r.asDict() for r in audits.collect()}
    lines = {}
    for r in C.repaired_messages(rows, audits).orderBy("position").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert set(got) == {1, 2, 3, 4, None}
    for key, row in got.items():
        mine = sorted(((k, t, r or " ", " " if x is None else x) for k, t, r, x in ROWS if k == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2:]))
        assert row == {"conv_id": key} | faults_and_repair(mine)
        assert hashlib.sha256("\n".join(lines.get(key, [])).encode()).hexdigest() == row["repaired_sha256"]
    assert C.audit_conversations(rows.where("false")).count() == 0
