"""Repairing the structure of conversations at the lowest cost.

A conversation should be an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Each turn can be kept, given
another role or deleted, and empty turns can be inserted. Every edit has a
cost, and of the cheapest lists of edits the one that comes first in ASCII
order is taken.

What the rest of a conversation costs depends only on which turn must come
next, so it is a vector of four costs. Only a few vectors occur once their
smallest cost is taken out. Tables say which vector comes before each of them
for every block of ``BLOCK`` turns, so the costs are found block by block from
the end. The edits are then read from the start; only there is each block
expanded into its single turns, again from its end, so that ties are settled
as if every turn had been looked at alone.

One task streams through a conversation and holds a byte per turn, not its
texts, so a very long conversation needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What came last: nothing, a system turn, a user turn, an assistant turn. An edit adds a user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ADDED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# A turn is known by its role's initial and whether it is truncated; what has to go is a kind of its own.
KINDS = [*product("sua?", (False, True)), None]
END_COSTS = (0, 2 * INSERT, INSERT, 0)

_EDITS = "conv_id long, turn long, fault string, was string, edit string, role string, text string"
_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def _options(kind: tuple[str, bool] | None, last: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    # What can be done with a turn, in ASCII order: the edit, what comes last then, and the cost to the end.
    yield "D", last, DELETE + after[last]
    if kind:
        initial, truncated = kind
        if (last, initial) in KEPT:
            kept = KEPT[last, initial]
            yield "K", kept, TRUNCATED * truncated + after[kept]
        yield "R", ADDED[last], RETYPE + TRUNCATED * truncated + after[ADDED[last]]


def _before(kind: tuple[str, bool] | None, after: tuple[int, ...]) -> tuple[int, ...]:
    costs = [min(cost for _, _, cost in _options(kind, last, after)) for last in range(4)]
    for _ in range(2):  # two inserted turns lead to every point that inserted turns can lead to
        costs = [min(cost, INSERT + costs[ADDED[last]]) for last, cost in enumerate(costs)]
    return tuple(costs)


class Tables:
    """Cost vectors by number, and which one comes before each for every block of turns."""

    def __init__(self) -> None:
        vectors, steps = [END_COSTS], []
        for vector in vectors:
            steps.append([])
            for kind in KINDS:
                before = _before(kind, vector)
                plain = tuple(c - min(before) for c in before)
                if plain not in vectors:
                    vectors.append(plain)
                steps[-1].append((vectors.index(plain), min(before)))
        self.one, cost = np.moveaxis(np.array(steps), -1, 0)
        blocks, size = self.one, 1
        while size < BLOCK:  # two blocks of a size make one of twice the size; the later one comes first
            n = blocks.shape[1]
            first, later = np.divmod(np.arange(n * n), n)
            blocks, cost = blocks[blocks[:, later], first], cost[:, later] + cost[blocks[:, later], first]
            size *= 2
        self.blocks, self.costs = blocks.tolist(), cost.tolist()
        self.one = self.one.tolist()
        self.start_cost = [v[START] for v in vectors]
        self.edits = [[[self._edit(kind, last, v) for last in range(4)] for kind in KINDS] for v in vectors]

    @staticmethod
    def _edit(kind: tuple[str, bool] | None, last: int, after: tuple[int, ...]) -> tuple[str, int]:
        # The edits up to and with one turn, and what comes last then.
        before, found = _before(kind, after), ""
        while True:
            options = {edit: (to, cost) for edit, to, cost in _options(kind, last, after)}
            options["I"] = (ADDED[last], INSERT + before[ADDED[last]])
            edit = min(e for e, (_, cost) in options.items() if cost == before[last])
            last, found = options[edit][0], found + edit
            if edit != "I":
                return found, last

    def plan(self, kinds: bytes) -> Iterator[str]:
        """The edits for each turn, and at last those after the end."""
        odd, vector, ends = len(kinds) % BLOCK, 0, []
        for at in range(len(kinds) - BLOCK, odd - 1, -BLOCK):
            code = 0
            for kind in kinds[at:at + BLOCK]:
                code = code * len(KINDS) + kind
            ends.append(vector)
            vector = self.blocks[vector][code]
        if odd:
            ends.append(vector)
        last, at = START, 0
        for vector in reversed(ends):
            block = kinds[at:at + (odd if at < odd else BLOCK)]
            at += len(block)
            after = [vector]
            for kind in block[:0:-1]:
                after.append(self.one[after[-1]][kind])
            for kind, vector in zip(block, reversed(after)):
                edits, last = self.edits[vector][kind][last]
                yield edits
        yield "I" * (END_COSTS[last] // INSERT)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Every conversation comes twice: first the kinds of its turns, then the turns themselves.
    tables, kinds, plan, conv, done, last = Tables(), bytearray(), None, None, 0, START
    for batch in batches:
        rows = []

        def add(edits: str, turn: tuple | None) -> None:
            nonlocal last
            for edit in edits:
                if edit == "I":
                    last = ADDED[last]
                    rows.append((conv, None, None, None, edit, ROLES[last], ""))
                    continue
                number, fault, role, text = turn
                if edit == "R":
                    last = ADDED[last]
                elif edit == "K":
                    last = KEPT[last, role[0]]
                rows.append((conv, number, fault, role, edit, ROLES[last] if edit == "R" else role, text))

        for own, kind, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if kind is not None:
                if own != conv:
                    kinds, plan, conv, done, last = bytearray(), None, own, 0, START
                kinds.append(kind)
                continue
            plan = plan or tables.plan(bytes(kinds))
            add(next(plan), turn)
            done += 1
            if done == len(kinds):
                add(next(plan), None)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [[]] * 7, [pa.int64()] * 2 + [pa.string()] * 5)],
            ["conv_id", "turn", "fault", "was", "edit", "role", "text"])


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation: one row for each turn and each inserted turn, in order.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not read. Turns come by their number, missing ones first, and equal
    ones by role and text. Roles count by their initial. ``fault`` is the first
    that holds: ``blank`` (no text), ``duplicate`` (role and text were there
    before), ``truncated`` (no ``.``, ``!`` or ``?`` at the end) or NULL. Blank
    and duplicate turns are deleted. ``edit`` is K (keep), R (another role), D
    (delete) or I (insert), ``was`` the role before and ``role`` the one after;
    the repaired conversation is what has another edit than D. Missing roles
    and texts count as empty, and rows without ``conv_id`` are left out. The
    rows of a conversation follow one another in one partition.
    """
    gap = r"\x20\x09-\x0D"
    turns = (turns.where(F.col("conv_id").isNotNull())
             .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                     *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))).repartition("conv_id"))
    number = F.asc_nulls_first("turn")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(number))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(number, "role", "text", "copy"))
    fault = (F.when(~F.col("text").rlike(f"[^{gap}]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{gap}]*\z"), "truncated"))
    initial = F.position(F.substring("role", 1, 1), F.lit("sua")) - 1
    role = F.when((F.col("role") == "") | (initial < 0), 3).otherwise(initial)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), len(KINDS) - 1).otherwise(
        2 * role + F.when(F.col("fault") == "truncated", 1).otherwise(0))
    marked = turns.withColumn("copy", copy).withColumn("place", place).withColumn("fault", fault)
    columns = ["turn", "fault", "role", "text"]
    ahead = F.struct(kind.cast("int").alias("kind"), *(F.lit(None).cast(marked.schema[c].dataType).alias(c)
                                                       for c in columns))
    twice = marked.select("conv_id", "place", F.explode(F.array(ahead, F.struct(
        F.lit(None).cast("int").alias("kind"), *columns))).alias("row"))
    return (twice.sortWithinPartitions("conv_id", F.col("row.kind").isNull(), "place").select("conv_id", "row.*")
            .mapInArrow(_repair, _EDITS))


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _REPORT.split(", ")]
    costs = {"K": 0, "R": RETYPE, "D": DELETE, "I": INSERT}
    conv, found = None, None

    def finish() -> dict:
        turns = found.pop("turns")
        return {**found, "conv_id": conv, "audit": "".join(found["audit"]),
                "gaps": turns[1] - turns[0] + 1 - turns[2] if turns else 0,
                "repaired_sha256": found["repaired_sha256"].hexdigest()}

    for batch in batches:
        done = []
        for own, edits in groupby(zip(*(column.to_pylist() for column in batch.columns)), lambda row: row[0]):
            if found is None or own != conv:
                if found is not None:
                    done.append(finish())
                conv, before, filled = own, None, False
                found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0) | {
                    "turns": None, "audit": [], "repaired_sha256": hashlib.sha256()}
            for _, turn, fault, was, edit, role, text in edits:
                found["audit"].append(edit)
                found["cost"] += costs[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
                if fault:
                    found[fault] += 1
                if was is not None:
                    found["illegal"] += before is not None and before + was[:1] not in ("su", "ua", "au")
                    before = was[:1]
                if turn is not None:  # turns come in order
                    low, high, count = found["turns"] or (turn, None, 0)
                    found["turns"] = low, turn, count + (turn != high)
                if edit != "D":
                    found["repaired_sha256"].update(f"{chr(10) if filled else ''}{role}:{text}".encode())
                    filled = True
        yield pa.RecordBatch.from_pylist(done, _report_schema(names))
    if found is not None:
        yield pa.RecordBatch.from_pylist([finish()], _report_schema(names))


def _report_schema(names: list[str]) -> pa.Schema:
    return pa.schema([(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64()) for name in names])


def report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a digest of the repaired one.

    ``turns`` are those of :func:`repair`. ``gaps`` counts the numbers between
    the first and the last turn that no turn has, ``illegal`` the neighbouring
    turns whose roles may not follow each other; ``audit`` holds the initials
    of all edits. The digest is of ``role:text`` for each turn that is left,
    joined by line feeds.
    """
    return repair(turns).mapInArrow(_sum_up, _REPORT)
