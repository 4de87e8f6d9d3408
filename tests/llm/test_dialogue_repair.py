"""Conversation repair against a plain search over all edits; every turn here is made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from coverlake.llm.dialogue_repair import repair, report

SCHEMA = "conv_id long, turn long, role string, text string, edits string"


def cheapest(turns):
    """Faults, cost, edits and repaired lines by trying edits in the order of cost, then of their letters."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    faults, seen, rows = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for _, _, role, text in turns:
        body = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        faults[fault] = faults.get(fault, 0) + 1
        seen.add((role, text))
        rows.append((role, text, fault))
    begun, done = re.compile(r"(s?(ua)*u?)?"), re.compile(r"(s?(ua)+)?")
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, initials, lines = heapq.heappop(heap)
        if at == len(rows) and done.fullmatch(initials):
            return *(faults[k] for k in ("blank", "duplicate", "truncated")), cost, edits, lines
        if (at, initials[-1:]) in visited:
            continue
        visited.add((at, initials[-1:]))
        options = [(2, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, initials, lines))
            if fault not in ("blank", "duplicate"):
                late = int(fault == "truncated")
                options += [(late, "K", at + 1, role, text)] + [(2 + late, "R", at + 1, r, text) for r in ("user", "assistant")]
        for more, edit, after, role, text in options:
            if role[:1] in ("s", "u", "a") and begun.fullmatch(initials + role[:1]):
                heapq.heappush(heap, (cost + more, edits + edit, after, initials + role[:1], (*lines, f"{role}:{text}")))


@pytest.mark.parametrize("chunk_turns", [3, 1000])
def test_edits_match_a_search_over_all_edits(spark, chunk_turns):
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No", "Why?", " \n", "", None, "ä!", "x" * 5000]
    rows = [(conv, rng.choice([None, *range(n)]), rng.choice(roles[:3] * 4 + roles), rng.choice(texts) if rng.random() < 0.4
             else f"Line {rng.random()}{rng.choice('.?,')}", "clash") for conv, n in [(None, 6), *((i, rng.randint(1, 9)) for i in range(80)), (99, 70)]
            for _ in range(n)]
    found = {r.conv_id: r for r in report(repair(spark.createDataFrame(rows, SCHEMA), chunk_turns)).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, r in found.items():
        turns = [(t, role, text) for c, t, role, text, _ in rows if c == conv]
        *wanted, lines = cheapest(turns)
        assert [r.blank, r.duplicate, r.truncated, r.cost, r.audit] == wanted, conv
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        ordered = sorted(((t is not None, t or 0, role or "", text or "") for t, role, text in turns))
        known = [t for some, t, _, _ in ordered if some]
        assert r.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        assert r.illegal == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(ordered, ordered[1:]))


def test_no_conversations(spark):
    assert report(repair(spark.createDataFrame([], SCHEMA))).count() == 0
