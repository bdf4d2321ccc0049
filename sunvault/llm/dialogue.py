"""Find and repair faults in the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.  Four edits lead there:
delete a row (D), insert an empty turn (I), keep a row (K) and give a row another role (R).  The cheapest sequence of edits is found by
iterative-deepening A*: a depth-first search in alphabetical order of the edits under a bound on the cost, which rises until a path is
accepted.  What a failed search proves about a state is remembered, so that no later one enters it in vain.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sunvault.llm.text import WHITE_SPACE

DELETE, INSERT, RENAME, TRUNCATED = 4, 3, 3, 3

#: By the turns before: nothing, a system turn, a user's and an assistant's, the initials that may follow and where they lead.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that an inserted or renamed turn gets there, and what ending there costs at least.
ROLE, TO_END = ("user", "user", "assistant", "user"), (0, 2 * INSERT, INSERT, 0)
LEGAL = ("su", "ua", "au")

#: Rows whose costs are settled together.
BLOCK = 32

ROW_SCHEMA = "position int, edit string, role string, text string"
REPORT_SCHEMA = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)


def edits(rows: list[tuple[str, str]], i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits possible before row ``i``: letter, cost, next row and next state, in alphabetical order."""
    last = i == len(rows)
    written = NEXT[state][ROLE[state][0]]
    if not last:
        initial, fault = rows[i]
        yield "D", DELETE, i + 1, state
    yield "I", INSERT, i, written
    if not last and fault in ("", "truncated"):
        more = TRUNCATED if fault else 0
        if initial in NEXT[state]:
            yield "K", more, i + 1, NEXT[state][initial]
        yield "R", RENAME + more, i + 1, written


def least_costs(rows: list[tuple[str, str]], costs_behind: list[int]) -> list[list[int]]:
    """For each row and state a cost that the rows from there on need at least, given what the rows behind them cost by state.

    Every row has its cheapest edit.  Of two rows that may not follow each other one needs a dearer edit, or a turn between them; such pairs
    are counted where they don't overlap.
    """
    free, found = min(costs_behind), [costs_behind]
    after: tuple[str, int, int, int] | None = None  # the next row that may stay: initial, cost, extra, bound of the rows behind it
    between = 0  # cost of the rows up to it, which must go
    for initial, fault in reversed(rows):
        if fault in ("blank", "duplicate"):
            found.append([c + DELETE for c in found[-1]])
            free += DELETE
            between += DELETE
            continue
        kept = initial in ("s", "u", "a")
        cost = (TRUNCATED if fault else 0) if kept else min(DELETE, RENAME + (TRUNCATED if fault else 0))
        extra = (DELETE - TRUNCATED if fault else RENAME) if kept else 0
        behind, free = free, free + cost
        if after and initial + after[0] not in LEGAL:
            free = max(free, cost + between + after[1] + min(extra, after[2]) + after[3])
        found.append([free if initial in NEXT[q] else max(free, cost + extra + behind) for q in range(4)])
        after, between = (initial, cost, extra, behind), 0
    return found[:0:-1]


def search(rows: list[tuple[str, str]], least: list[list[int]], start: int, state: int, settled: int | None = None) -> str:
    """Letters of the cheapest edits from row ``start`` on, or up to row ``settled``, whose ``least`` costs are exact.

    Leaves the exact cost in ``least``, and what it has learnt about the other states.
    """
    while True:
        path: list[str] = []
        stack = [(start, state, least[start][state], edits(rows, start, state))]
        while stack:
            i, q, left, open_edits = stack[-1]
            if i == settled or settled is None and i == len(rows) and TO_END[q] == 0:
                return "".join(path)
            for letter, cost, j, to in open_edits:
                if least[j][to] <= left - cost:
                    path.append(letter)
                    stack.append((j, to, left - cost, edits(rows, j, to)))
                    break
            else:
                least[i][q] = min(cost + least[j][to] for _, cost, j, to in edits(rows, i, q))
                stack.pop()
                del path[-1:]


def cheapest_edits(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make ``rows`` (initial of the role, fault) sound; of equal ones the first by letters.

    The costs are settled from the end in blocks, so that time grows with the number of rows and not with its square.
    """
    least: list[list[int]] = [[]] * len(rows) + [list(TO_END)]
    settled = len(rows)
    while settled:
        start = (settled - 1) // BLOCK * BLOCK
        least[start:settled] = least_costs(rows[start:settled], least[settled])
        for state in range(4):
            search(rows, least, start, state, settled)
        settled = start
    path = search(rows, least, 0, 0)
    return least[0][0], path


class _Conversation:
    """Collects what the repair of one conversation needs of its rows: a few bytes each."""

    def __init__(self):
        self.rows: list[tuple[str, str]] = []
        self.seen: set[bytes] = set()
        self.first = self.last = None
        self.turns = 0

    def add(self, turn: int | None, initial: str, end: str, content: bytes) -> None:
        fault = "blank" if not end else "duplicate" if content in self.seen else "" if end in ".!?" else "truncated"
        self.seen.add(content)
        self.rows.append((initial, fault))
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1

    def report(self) -> tuple:
        cost, audit = cheapest_edits(self.rows)
        faults = [fault for _, fault in self.rows]
        illegal = sum(a + b not in LEGAL for (a, _), (b, _) in zip(self.rows, self.rows[1:]))
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _plain(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and the cheapest edits against them.

    Rows go by ``turn``, nulls first, then by role and text.  A row's first fault counts: ``blank``, without any text; ``duplicate``, with
    role and text of an earlier row; ``truncated``, without a full stop, question or exclamation mark at its end.  The first two must be deleted, and a
    truncated row that stays costs more.  ``illegal`` counts neighbours whose roles may not follow each other, ``gaps`` the numbers that are missing between the
    first and last turn.  ``audit`` has a letter for each edit, ``cost`` is their sum.  Null roles and texts are empty; a null ``conv_id`` is
    one conversation.  Only a few bytes of each row are held, so long texts are no burden.
    """
    end = F.right(F.rtrim("text", F.lit(f" {WHITE_SPACE}")), F.lit(1))
    content = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    rows = _in_order(_plain(turns)).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), end.alias("end"), content.alias("content"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, id_type = None, None, None

        def reports(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 8
            types = [id_type, *[pa.int64()] * 6, pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", *REPORT_NAMES])

        for batch in batches:
            done, id_type = [], batch.schema.field("conv_id").type
            for conv, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    if state is not None:
                        done.append((current, *state.report()))
                    current, state = conv, _Conversation()
                state.add(*row)
            yield reports(done)
        if state is not None:
            yield reports([(current, *state.report())])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"conv_id {kind}, {REPORT_SCHEMA}")


REPORT_NAMES = [column.split()[0] for column in REPORT_SCHEMA.split(", ")]


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 1, ``edit``, ``role`` and ``text`` of each turn that stays or is new.

    ``repairs`` is the result of ``find_repairs`` for the same turns.  A conversation's edits travel ahead of its rows, which stream past them,
    so its length is no matter.  The result's rows are in order inside one partition.
    """
    plans = repairs.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _in_order(plans.unionByName(_plain(turns).withColumn("part", F.lit(1))), "part").select("conv_id", "part", "role", "text")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, at, state, position, id_type = None, "", 0, 0, 0, None
        for batch in batches:
            out, id_type = [], batch.schema.field("conv_id").type

            def emit(letter: str, role: str, text: str) -> None:
                nonlocal position, state
                position += 1
                role = role if letter == "K" else ROLE[state]
                state = NEXT[state][role[0]]
                out.append((current, position, letter, role, text))

            def insert() -> None:
                nonlocal at
                while audit[at : at + 1] == "I":
                    at += 1
                    emit("I", "", "")

            for conv, part, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    current, audit, at, state, position = conv, text, 0, 0, 0
                else:
                    letter = audit[at]
                    at += 1
                    if letter != "D":
                        emit(letter, role, text)
                insert()
            columns = list(zip(*out)) or [()] * 5
            types = [id_type, pa.int32(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "position", "edit", "role", "text"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(edited, f"conv_id {kind}, {ROW_SCHEMA}")
