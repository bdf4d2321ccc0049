"""Conversation repair against a search that settles states by cost.  All turns here are made up."""

from __future__ import annotations

import heapq
import random

from sunvault.llm import dialogue

WRITTEN = {0: "u", 1: "u", 2: "a", 3: "u"}
AFTER = {"s": 1, "u": 2, "a": 3}


def settled(rows):
    """Least (cost, letters) by taking the cheapest open path first."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, path, i, state = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in (0, 3):
            return cost, path
        written = WRITTEN[state]
        heapq.heappush(heap, (cost + 3, path + "I", i, AFTER[written]))
        if i < len(rows):
            initial, fault = rows[i]
            heapq.heappush(heap, (cost + 4, path + "D", i + 1, state))
            if fault in ("", "truncated"):
                more = 3 if fault else 0
                heapq.heappush(heap, (cost + more + 3, path + "R", i + 1, AFTER[written]))
                if initial == written or (initial == "s" and state == 0):
                    heapq.heappush(heap, (cost + more, path + "K", i + 1, AFTER[initial]))


def test_cheapest_edits():
    rng = random.Random(2)
    for n in range(3000):
        size = rng.randrange(9) if n % 5 else rng.randrange(30, 100)
        rows = [(rng.choice("suuuaaax"), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(size)]
        assert dialogue.cheapest_edits(rows) == settled(rows), rows


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edit string").repartition(3)
    found = dialogue.find_repairs(turns)
    reports = {r["conv_id"]: r.asDict() for r in found.collect()}
    kept = dialogue.apply_repairs(turns, found).orderBy("conv_id", "position").collect()
    return reports, {c: [(r["edit"], r["role"], r["text"]) for r in kept if r["conv_id"] == c] for c in reports}


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 1, "user", "Hello there."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 6, "user", "And then"),
        (2, 0, None, None), (2, 1, "user", " \n"),
        (3, None, "system", "Be kind."), (3, 4, "user", "Why?  \n"), (3, 5, "user", "Because."),
        (None, 1, "tool", "42."),
    ]
    reports, turns = repaired(spark, [(*r, "an extra column") for r in rows])
    one = reports[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (3, 0, 1, 1, 1)
    assert one["audit"] == "KKDD" and one["cost"] == 8 and turns[1] == [("K", "user", "Hello there."), ("K", "assistant", "Hi!")]
    assert reports[2]["audit"] == "DD" and reports[2]["blank"] == 2 and turns[2] == []
    assert reports[3]["gaps"] == 0 and turns[3] == [("K", "system", "Be kind."), ("K", "user", "Why?  \n"), ("R", "assistant", "Because.")]
    assert reports[None]["audit"] == "D" and turns[None] == []


def test_a_long_conversation(spark):
    rows = [(7, t, ("user", "assistant")[t % 2] if t % 10 else "user", f"Turn {t}.", "") for t in range(20_000)]
    reports, turns = repaired(spark, rows)
    assert reports[7]["cost"] == 0 and len(turns[7]) == 20_000


def test_empty_table(spark):
    assert repaired(spark, []) == ({}, {})
