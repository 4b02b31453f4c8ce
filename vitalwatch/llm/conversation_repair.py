"""Repair of conversations whose turns are out of order, missing, repeated, empty or cut off.

A sound conversation has the role initials ``(s?(ua)+)?``: perhaps a system turn, then user and assistant in
turn. A generalised parser reads the turns once, keeping or mending each in every way that the grammar
allows. Its stacks form one graph, in which stacks with equal tops merge into the cheapest.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tops of the parser's stack: nothing, a system turn, an open user turn, or whole exchanges.
EMPTY, SYSTEM, USER, EXCHANGES = range(4)

#: The top that a turn leaves where the grammar allows it. An assistant turn closes its exchange.
SHIFT = {
    (EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): EXCHANGES, (EXCHANGES, "u"): USER,
}
COMPLETE = (EMPTY, EXCHANGES)

#: Costs of the edits Delete, Insert, Keep and Rerole, and of keeping a turn that was cut off.
COST = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED_COST = 1

#: Any stack can go on like any other for at most this much, so one that costs more can't win.
SLACK = 5

#: Edits that stacks may differ in before those they share are written out.
OPEN_EDITS = 64

_BLANKS = " \t\n\x0b\x0c\r"
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_TURNS = "conv_id long, position long, edit string, role string, text string"


@dataclass
class Repair:
    """The parse of one conversation: its possible stacks, and what its turns have in common so far.

    Each stack is (cost, edits, turns): the edits since the last ones that all stacks share, and the turn
    (role, text), or None, that each edit leaves.
    """

    stacks: dict = field(default_factory=lambda: {EMPTY: (0, "", ())})
    audit: list = field(default_factory=list)
    counts: dict = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0))
    digest: object = field(default_factory=hashlib.sha256)
    written: int = 0
    last_initial: str | None = None
    last_turn: int | None = None
    first_turn: int | None = None

    def __post_init__(self):
        self._insert(self.stacks)

    def _insert(self, stacks: dict) -> None:
        """Add missing user and assistant turns to every stack where that gives a cheaper one."""
        waiting = list(stacks)
        while waiting:
            top = waiting.pop()
            cost, edits, turns = stacks[top]
            for role in ("user", "assistant"):
                after = SHIFT.get((top, role[0]))
                if after is not None and (after not in stacks or (cost + COST["I"], edits + "I") < stacks[after][:2]):
                    stacks[after] = (cost + COST["I"], edits + "I", (*turns, (role, "")))
                    waiting.append(after)

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> Iterator[tuple]:
        """Take the next turn; give the repaired turns that are now settled."""
        if turn is not None:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.counts["turns"] += turn != self.last_turn
            self.last_turn = turn
        initial = role[:1]
        if self.last_initial is not None:
            self.counts["illegal"] += self.last_initial + initial not in ("su", "ua", "au")
        self.last_initial = initial
        body = text.rstrip(_BLANKS)
        fault = "blank" if not body else "duplicate" if repeated else "truncated" if body[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1

        extra, stacks = TRUNCATED_COST * (fault == "truncated"), {}
        for top, (cost, edits, turns) in self.stacks.items():
            ways = [(top, COST["D"], "D", None)]
            if fault not in ("blank", "duplicate"):
                ways += [(SHIFT.get((top, initial)), extra, "K", (role, text))]
                ways += [(SHIFT.get((top, r[0])), extra + COST["R"], "R", (r, text)) for r in ("user", "assistant")]
            for after, more, edit, left in ways:
                if after is not None and (after not in stacks or (cost + more, edits + edit) < stacks[after][:2]):
                    stacks[after] = (cost + more, edits + edit, (*turns, left))
        self._insert(stacks)
        limit = min(cost for cost, *_ in stacks.values()) + SLACK
        self.stacks = {top: stack for top, stack in stacks.items() if stack[0] <= limit}
        if any(len(edits) > OPEN_EDITS for _, edits, _ in self.stacks.values()):
            yield from self._settle()

    def _settle(self) -> Iterator[tuple]:
        """Write out the edits that all stacks share, so that memory doesn't grow with the conversation."""
        found = [list(zip(edits, turns)) for _, edits, turns in self.stacks.values()]
        n = len(os.path.commonprefix(found))
        self.stacks = {top: (cost, edits[n:], turns[n:]) for top, (cost, edits, turns) in self.stacks.items()}
        for edit, turn in found[0][:n]:
            self.audit.append(edit)
            if turn:
                self.digest.update(("\n" * (self.written > 0) + ":".join(turn)).encode())
                self.written += 1
            yield (len(self.audit) - 1, edit, *(turn or (None, None)))

    def finish(self) -> Iterator[tuple]:
        """Settle for the cheapest sound conversation."""
        top = min((top for top in COMPLETE if top in self.stacks), key=lambda top: self.stacks[top][:2])
        self.stacks = {top: self.stacks[top]}
        self.cost = self.stacks[top][0]
        yield from self._settle()

    def report(self) -> tuple:
        """Columns of ``repair_report`` after the id."""
        n, counts = self.counts["turns"], self.counts
        gaps = self.last_turn - self.first_turn + 1 - n if n else 0
        return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], counts["illegal"], self.cost, "".join(self.audit), self.digest.hexdigest())


def _repaired(batches: Iterable[pa.RecordBatch], turns: bool) -> Iterator[list[tuple]]:
    """Repaired turns, or reports, of conversations whose rows follow each other, over any batches."""
    repair, own = None, None
    for batch in batches:
        out = []
        for conv_id, turn, role, text, repeated in zip(*[column.to_pylist() for column in batch.columns]):
            if repair is None or conv_id != own:
                if repair:
                    settled = [(own, *row) for row in repair.finish()]
                    out += settled if turns else [(own, *repair.report())]
                repair, own = Repair(), conv_id
            settled = [(own, *row) for row in repair.read(turn, role, text, repeated)]
            out += settled if turns else []
        yield out
    if repair:
        settled = [(own, *row) for row in repair.finish()]
        yield settled if turns else [(own, *repair.report())]


def _repair(conversations: DataFrame, schema: str, turns: bool) -> DataFrame:
    """Bring each conversation's rows together in order, mark repeated ones, and parse them in one pass."""
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).repartition("conv_id")
    # Both sorts stay within the partitions, and spill where a conversation is longer than memory.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ordered = rows.withColumn("repeated", F.row_number().over(same) > 1).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated"
    )
    made = conversations.sparkSession.createDataFrame([], schema).schema
    arrow = pa.schema([(f.name, pa.int64() if f.dataType.typeName() == "long" else pa.string()) for f in made])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _repaired(batches, turns):
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)

    return ordered.mapInArrow(parse, made)


def repair_turns(conversations: DataFrame) -> DataFrame:
    """Every edit that makes the conversations sound, in order, with the turn that it leaves.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are read by number,
    those without one first, equal ones by role and text; null roles and texts count as empty. Returns
    conv_id, position (from 0), edit (K keep, R rerole, D delete, I insert), role and text (null if deleted).
    The edits are the cheapest, and the first in alphabetical order among equally cheap ones. A turn without
    text, or equal to an earlier one of its conversation, is always deleted.
    """
    return _repair(conversations, _TURNS, turns=True)


def repair_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, and the cheapest repair as found by ``repair_turns``.

    gaps: missing turn numbers; blank, duplicate, truncated: turns by their first fault (no text, seen earlier,
    not ended by ``.``, ``!`` or ``?``); illegal: neighbours whose roles can't follow each other; cost and
    audit: the edits' total cost and their letters; repaired_sha256: hash of the repaired ``role:text``
    lines. Conversations of ``ids`` (``conv_id``) without a turn get zeros, no edits and the hash of nothing.
    """
    report = _repair(conversations, _REPORT, turns=False)
    if ids is None:
        return report
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    every = ids.select(F.col("conv_id").alias("id")).distinct()
    found = every.join(report, F.expr("id <=> conv_id"), "left")
    return found.select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in report.columns[1:]])
