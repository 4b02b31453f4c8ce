"""Repair of conversations against a search through all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from vitalwatch.llm.conversation_repair import repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string, repeated string, copy int"


def plain_repair(rows):
    """The cheapest edits among all of up to two inserted turns anywhere, and what they leave."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    faults, seen = [], set()
    for _, role, text in rows:
        body = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    inserts = ["", "u", "a", "ua", "au"]
    best = None
    for gaps in product(inserts, repeat=len(rows) + 1):
        if sum(map(len, gaps)) > 2:
            continue
        for edits in product("DKua", repeat=len(rows)):
            if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)):
                continue
            cost = 2 * sum(map(len, gaps)) + sum({"D": 3, "K": 0}.get(e, 2) + (f == "truncated" and e != "D") for e, f in zip(edits, faults))
            left, audit = [({"u": "user", "a": "assistant"}[i], "") for i in gaps[0]], "I" * len(gaps[0])
            for (_, role, text), edit, gap in zip(rows, edits, gaps[1:]):
                if edit != "D":
                    left.append(({"u": "user", "a": "assistant"}.get(edit, role), text))
                left += [({"u": "user", "a": "assistant"}[i], "") for i in gap]
                audit += ("R" if edit in "ua" else edit) + "I" * len(gap)
            initials = "".join((role or " ")[:1] or " " for role, _ in left)
            if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, left)
    return faults, best


def test_repairs_are_the_cheapest_of_all(spark):
    draw, rows = random.Random(3), []
    for conv_id in range(120):
        for turn in range(draw.randrange(1, 5)):
            role = draw.choices(["user", "assistant", "system", None, ""], [8, 8, 3, 1, 1])[0]
            text = draw.choices(["Yes.", "No!\n", "cut", " \t", None, f"{turn}?"], [4, 4, 3, 1, 1, 9])[0]
            rows.append((conv_id, draw.choice([turn, turn, turn + 3, None]), role, text))
    table = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA).repartition(5)
    found = {r.conv_id: r for r in repair_report(table).collect()}
    left = {}
    for r in sorted(repair_turns(table).collect()):
        left.setdefault(r.conv_id, []).append(r)
    assert len(found) == 120
    for conv_id, got in found.items():
        own = [r[1:] for r in rows if r[0] == conv_id]
        faults, (cost, audit, turns) = plain_repair(own)
        turns = [(role, text or "") for role, text in turns]
        numbers = {t for t, *_ in own if t is not None}
        assert (got.cost, got.audit) == (cost, audit), own
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        assert "".join(r.edit for r in left[conv_id]) == audit
        assert [(r.role, r.text) for r in left[conv_id] if r.edit != "D"] == turns


def test_long_conversation_and_those_without_turns(spark):
    n = 60_000
    roles = ["user", "assistant"]
    rows = [(1, i, roles[(i + i // 1000) % 2], f"Turn {i}.", "", "", 0) for i in range(n)] + [(None, 0, "user", "Hi.", "", "", 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(table, ids).collect()}
    assert found[1].illegal == n // 1000 - 1 and found[1].cost <= 2 * (n // 1000) and len(found[1].audit) >= n
    assert tuple(found[2]) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert (found[None].cost, found[None].audit) == (2, "KI")
    assert repair_report(table.limit(0)).count() == 0
