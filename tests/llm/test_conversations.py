"""Repaired conversations against a search of all edits; the turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from claimlens.llm import conversations
from claimlens.llm.conversations import audit_conversations, cheapest_edits, repair_report, repaired_turns

SPACE = " \t\n\x0b\x0c\r"


def _all_edits(rows):
    """Cheapest (cost, audit, repaired rows) by trying every sequence of edits with up to three inserts in a row."""
    best = (10**9, "", ())
    stack = [(0, 0, "", (), 0)]
    while stack:
        i, cost, audit, out, inserts = stack.pop()
        if cost > best[0]:
            continue
        initials = "".join(r[:1] for r, _ in out)
        if not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(best, (cost, audit, out))
        for role in ("user", "assistant"):
            if inserts < 3:
                stack.append((i, cost + 3, audit + "I", (*out, (role, "")), inserts + 1))
        if i < len(rows):
            role, text, fault = rows[i]
            stack.append((i + 1, cost + 4, audit + "D", out, 0))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                stack.append((i + 1, cost, audit + "K", (*out, (role, text)), 0))
                for new in ("user", "assistant"):
                    stack.append((i + 1, cost + 3, audit + "R", (*out, (new, text)), 0))
    return best


def _expected(turns):
    rows, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(SPACE)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, audit, out = _all_edits(rows)
    faults = [f for _, _, f in rows]
    numbers = [t for t, _, _ in turns if t is not None]
    initials = [r[:1] for r, _, _ in rows]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    }


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(5)
    texts = ["Yes.", "No!", "why", "", " \n", "Ünïcode?", "so it goes . "]
    out = defaultdict(list)
    for conv in range(150):
        for turn in range(rng.randrange(1, 6)):
            row = (turn * rng.choice([1, 1, 2]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool"]), f"{rng.choice(texts)}")
            if row[0] not in {t for t, _, _ in out[conv]}:
                out[conv] += [row] * rng.choice([1, 1, 1, 2])
    out[1000] = [(None, "user", "Yes.")]
    return {c: sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)) for c, rows in out.items()}


@pytest.mark.parametrize("block", [1000, 2])
def test_repair_is_the_cheapest_of_all(spark, turns, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rows = [(c, *r, "x") for c, all_rows in turns.items() for r in all_rows] + [(None, 1, "user", "Lost.", "x")]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string")
    ids = spark.createDataFrame([(c,) for c in [*turns, *turns, 5000, None]], "conv_id long")
    found = {r.conv_id: r.asDict() for r in repair_report(table, ids).collect()}
    assert found.pop(5000)["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found == {c: {"conv_id": c, **_expected(rows)} for c, rows in turns.items()}


def test_repaired_turns_alternate(spark, turns):
    rows = [(str(c), *r) for c, all_rows in turns.items() for r in all_rows] + [("null", None, None, None)]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    out = defaultdict(str)
    for r in sorted(repaired_turns(table, audit_conversations(table)).collect(), key=lambda r: r.place):
        out[r.conv_id] += r.role[0]
    assert all(re.fullmatch("s?(ua)+", roles) for roles in out.values()) and len(out) > 100
    assert repair_report(table.where("false"), table.where("false")).isEmpty()


def test_long_ties_are_compared_by_their_first_difference():
    audits = conversations.Audits()
    rng = random.Random(2)
    texts = {0: ""}
    for _ in range(600):
        parent, letter = rng.choice(list(texts)[-20:]), rng.choice("DK")
        texts[audits.extend(parent, letter)] = texts[parent] + letter
    audits.hash = [h % 7 for h in audits.hash]  # equal hashes of different texts are found out
    for _ in range(3000):
        a, b = rng.sample(list(texts), 2)
        assert audits.less(a, b) == (texts[a] < texts[b])
    assert cheapest_edits([])[conversations.EMPTY] == (0, "")
