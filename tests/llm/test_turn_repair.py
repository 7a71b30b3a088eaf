"""Repairs of chat turns compared with a search over all edits.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pressoir.llm import turn_repair

FULL = {"u": "user", "a": "assistant"}
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple]) -> tuple:
    """Gaps, faults, illegal successions, cost, initials and digest, from the best edits per last role."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(t, role or "", text or "") for t, role, text in turns]
    best, seen, faults = {"": (0, "", ())}, set(), []

    def keep_least(ways, last, way):
        if last not in ways or way[:2] < ways[last][:2]:
            ways[last] = way

    def insert(ways):
        ways = dict(ways)
        for _ in range(3):
            for last, (cost, edits, lines) in list(ways.items()):
                keep_least(ways, AFTER[last], (cost + 3, edits + "I", lines + (FULL[AFTER[last]] + ":",)))
        return ways

    for _, role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "b" if not body else "d" if (role, text) in seen else "t" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        now = {}
        for last, (cost, edits, lines) in insert(best).items():
            keep_least(now, last, (cost + 4, edits + "D", lines))
            if fault in ("b", "d"):
                continue
            cost += 3 * (fault == "t")
            follows = AFTER[last]
            if role[:1] == follows or (role[:1] == "s" and not last):
                keep_least(now, role[:1], (cost, edits + "K", lines + (f"{role}:{text}",)))
            keep_least(now, follows, (cost + 3, edits + "R", lines + (f"{FULL[follows]}:{text}",)))
        best = now
    cost, edits, lines = min(way for last, way in insert(best).items() if last in ("", "a"))
    numbers = {t for t, _, _ in turns if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, "bdt"), illegal,
            cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations() -> dict:
    draw = random.Random(8)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "so it", " \n", "", None, "Why?\n ", "one", "two."]
    made = {i: [(draw.choice([None, *range(9)]), draw.choices(roles, [5, 5, 1, 1, 1])[0], draw.choice(texts) if draw.random() < .5
                 else f"{draw.random()}.") for _ in range(draw.randint(1, 14))] for i in range(60)}
    made[100] = [(i, "user", f"Line {i}.") for i in range(21)]                       # one role throughout
    made[101] = [(i, "user", "Same.") for i in range(18)]                            # one turn over and over
    made[102] = [(3, "assistant", "Copy.")] * 30
    made[103] = [(i, ("user", "assistant")[i % 2], f"Part {i}") for i in range(15)]  # every turn breaks off
    made[None] = [(0, "user", "Hello."), (1, "assistant", "Hello!"), (1, "assistant", "Hello!")]
    return made


@pytest.mark.parametrize("chunk", [4, turn_repair.CHUNK])
def test_cheapest_repairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(turn_repair, "CHUNK", chunk)
    made = conversations()
    rows = [(c, *t, "x") for c, turns in made.items() for t in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string").repartition(3)
    edited = turn_repair.repair_turns(df)
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(edited).collect()}
    assert got == {c: cheapest(turns) for c, turns in made.items()}


def test_no_turns(spark):
    edited = turn_repair.repair_turns(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert turn_repair.repair_report(edited).count() == 0
