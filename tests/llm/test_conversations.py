"""The repair of conversations against a search over all lists of edits. All chat turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from tillflow.llm.conversations import repair, report

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
GAP = " \t\n\x0b\x0c\r"


def cheapest(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired turns, by a shortest-path search over (cost, edits)."""
    heap, seen = [(0, "", 0, "", [])], set()
    while True:
        cost, edits, at, roles, out = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, out
        if (at, roles[-1:], len(roles) == 1) in seen:
            continue
        seen.add((at, roles[-1:], len(roles) == 1))

        def go(price: int, edit: str, step: int, role: str = "", text: str = "") -> None:
            longer = roles + role[:1]
            if re.fullmatch("s?(ua)*u?", longer):
                heapq.heappush(heap, (cost + price, edits + edit, at + step, longer,
                                      [*out, f"{role}:{text}"] if role else out))

        for role in ("user", "assistant"):
            go(2, "I", 0, role)
        if at < len(turns):
            fault, role, text = turns[at]
            go(3, "D", 1)
            if fault in (None, "truncated"):
                go(fault is not None, "K", 1, role or "?", text)
                for other in ("user", "assistant"):
                    go(2 + (fault is not None), "R", 1, other, text)


def expected(rows: list[tuple]) -> dict[int, tuple]:
    found = {}
    for conv in {r[0] for r in rows if r[0] is not None}:
        own = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        turns, seen = [], set()
        for _, _, role, text in own:
            fault = ("blank" if not text.strip(GAP) else "duplicate" if (role, text) in seen
                     else "truncated" if text.strip(GAP)[-1] not in ".!?" else None)
            seen.add((role, text))
            turns.append((fault, role, text))
        numbers = {r[1] for r in own if r[0]}
        cost, edits, out = cheapest(turns)
        initials = [t[1][:1] for t in turns]
        found[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                       *(sum(t[0] == f for t in turns) for f in ("blank", "duplicate", "truncated")),
                       sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
                       cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())
    return found


def made_up_turns() -> list[tuple]:
    rng, rows = random.Random(3), []
    for conv in range(250):
        for turn in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 12])):
            rows.append((conv, rng.choice([turn, turn, turn, turn + 2, None]),
                         rng.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]),
                         rng.choice(["Yes.", "No!", "Why?\n", "cut off", " \t", "", None, f"Turn {turn}.",
                                     f"turn {turn}"]), "x"))
    rows += [(900, 1, "user", "Hi.", None), (900, 1, "user", "Hi.", None), (901, None, None, None, None),
             (902, 5, "user", "é. " * 50_000, None), (None, 1, "user", "No conversation.", None)]
    return rows


def test_repairs_are_the_cheapest(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert {r[0]: tuple(r[1:]) for r in report(turns).collect()} == expected(rows)


def test_repaired_turns_follow_the_pattern(spark):
    long = [(1, i, "user" if i % 3 else "assistant", f"Turn {i}.", None) for i in range(5000)]
    found = repair(spark.createDataFrame(long + made_up_turns(), SCHEMA)).where("edit <> 'D'").collect()
    roles = {}
    for row in found:
        roles[row["conv_id"]] = roles.get(row["conv_id"], "") + row["role"][0]
    assert all(re.fullmatch("s?(ua)+", r) for r in roles.values())
    assert len(roles[1]) > 5000


def test_no_turns(spark):
    assert report(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("column,audit", [("turn", "IKKI"), ("role", "RR"), ("text", "DD")])
def test_columns_without_any_value(spark, column, audit):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes.", "x")], SCHEMA)
    found = report(rows.withColumn(column, F.lit(None).cast(rows.schema[column].dataType))).first()
    assert (found["audit"], found["gaps"]) == (audit, 0)
