"""Repaired conversations against a search for the cheapest edits, turn by turn."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

from washboard.llm import conversations
from washboard.llm.conversations import FOLLOWS, ROLES, SPACES

ROWS = "conv_id bigint, turn bigint, role string, text string, place string, part string, fault string"


def cheapest(turns):
    """Cost, edits and result by a search that always goes on from the cheapest edits so far."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits, out
        steps = [(5, "I", 0, q, "") for q in ROLES]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((2, "D", 1, last, None))
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                steps += [(more, "K", 1, role[:1], text)] + [(1 + more, "R", 1, q, text) for q in ROLES]
        for price, edit, taken, q, text in steps:
            if edit == "D" or (last, q) in FOLLOWS:
                role = () if text is None else ((turns[at][0] if edit == "K" else ROLES[q], text),)
                heapq.heappush(heap, (cost + price, edits + edit, at + taken, q, out + role))


def test_edits_of_all_short_conversations():
    fault = lambda letter: "blank" if letter.isdigit() else "truncated" if letter.isupper() else ""
    initial = dict(zip("1234", "suax"))
    for n in range(5):
        for turns in itertools.product("suaxSUA12", repeat=n):
            rows = [(initial.get(t, t).lower(), "text", fault(t)) for t in turns]
            assert conversations.cheapest_edits("".join(turns)) == cheapest(rows)[:2]


def test_repair_of_damaged_conversations(spark):
    # All turns are made up for this test, the broken ones on purpose.
    rng = random.Random(2)
    texts = ["Hello.", "Why?", "So it is!  \n", "cut off", "", " \t", None, "Hello.", "é.", "a:b."]
    rows = [(i % 23 if i % 40 else None, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None, ""]),
             rng.choice(texts)) for i in range(400)]
    rows += [(99, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(700)] + [(98, 1, "user", "Same.")] * 5
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], ROWS)
    by_id = {}
    for conv_id, turn, role, text in rows:
        by_id.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(table).collect()}
    assert got.keys() == by_id.keys()
    for conv_id, turns in by_id.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        seen, judged = set(), []
        for _, role, text in turns:
            end = text.strip(SPACES)[-1:]
            judged.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"))
            seen.add((role, text))
        numbers = {t for t, *_ in turns if t is not None}
        faults = [f for *_, f in judged]
        cost, edits, out = cheapest(judged)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert got[conv_id] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"), faults.count("duplicate"),
                                faults.count("truncated"), illegal, cost, edits, digest), conv_id


def test_empty_table(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], ROWS))
    assert report.count() == 0 and repaired.count() == 0 and conversations.digests(repaired).count() == 0
