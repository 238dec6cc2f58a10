"""Repairs the turn structure of conversations with as few edits as possible.

A conversation should be an optional system turn and then user and assistant turns
in alternation, with nothing blank, repeated or cut off.  Edits keep a turn (K),
give it another role (R), delete it (D) or insert an empty turn (I).  The cheapest
edits are found by iterative-deepening A*: a depth-first search tries edits in
the order of their letters under a cost bound, and the bound rises until a path
is accepted.  States that have failed with the same budget or more are skipped.  The first
accepted path is the cheapest, and of several the first in ASCII order.

Long conversations are searched piece by piece for every state at a piece's ends,
and the pieces are then searched in the same way as single turns are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.llm.groups import runs

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
PIECE = 32
BLANKS = " \t\n\x0b\x0c\r"
# Turns of one number and role are taken by so many first letters of their text.
LEAD_LETTERS = 64
NO_TURN = -(1 << 63)

ROLES, FAULTS = "sua?", "fine truncated blank duplicate".split()
# What the repaired turns so far end with.
NOTHING, SYSTEM, USER, ASSISTANT, DONE = range(5)
INSERTED = {NOTHING: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

Option = tuple[str, int, bool, int]
Step = dict[int, list[Option]]


def turn_step(code: int) -> Step:
    """For each state, the edits of a turn: letters, cost, whether the turn is done with, and the state after."""
    role, fault = ROLES[code // 4], FAULTS[code % 4]
    extra = TRUNCATED if fault == "truncated" else 0
    step = {}
    for state, inserted in INSERTED.items():
        filled = AFTER[inserted[0]]
        edits = [("D", DELETE, True, state), ("I", INSERT, False, filled)]
        if fault in ("fine", "truncated"):
            if role == inserted[0] or (role == "s" and state == NOTHING):
                edits.append(("K", extra, True, AFTER[role]))
            edits.append(("R", REROLE + extra, True, filled))
        step[state] = edits
    return step


TURN_STEPS = [turn_step(code) for code in range(len(ROLES) * len(FAULTS))]
END = {NOTHING: [("", 0, True, DONE)], ASSISTANT: [("", 0, True, DONE)],
       USER: [("I", INSERT, False, ASSISTANT)], SYSTEM: [("I", INSERT, False, USER)]}


def cheapest_path(steps: list[Step], start: int, goal: int) -> tuple[int, str]:
    """Cost and letters of the cheapest way from ``start`` through all ``steps`` to ``goal``, which must exist."""
    rest = [0]
    for step in reversed(steps):
        rest.append(rest[-1] + min((cost for edits in step.values() for _, cost, on, _ in edits if on), default=0))
    rest.reverse()
    bound, path = rest[0], []
    failed: dict[tuple[int, int], int] = {}  # the largest budget with which a state led nowhere

    def reach(place: int, state: int, budget: int) -> bool:
        if place == len(steps):
            return state == goal
        if failed.get((place, state), -1) >= budget:
            return False
        for letters, cost, on, after in steps[place].get(state, ()):
            if cost + rest[place + on] <= budget:
                path.append(letters)
                if reach(place + on, after, budget - cost):
                    return True
                path.pop()
        failed[place, state] = budget
        return False

    while not reach(0, start, bound):
        bound += 1
    return bound, "".join(path)


def joined(steps: list[Step]) -> Step:
    """The steps as one: for each state before, the cheapest edits to every state that can follow."""
    out = {}
    for start in INSERTED:
        reachable = {start}
        for step in steps:
            while more := {o[3] for s in reachable for o in step.get(s, ()) if not o[2]} - reachable:
                reachable |= more
            reachable = {o[3] for s in reachable for o in step.get(s, ()) if o[2]}
        paths = [(cheapest_path(steps, start, goal), goal) for goal in reachable]
        out[start] = sorted((letters, cost, True, goal) for (cost, letters), goal in paths)
    return out


@lru_cache(1 << 15)
def piece_step(codes: bytes) -> Step:
    return joined([TURN_STEPS[c] for c in codes])


@lru_cache(1 << 15)
def short_repair(codes: bytes) -> tuple[int, str]:
    return cheapest_path([*(TURN_STEPS[c] for c in codes), END], NOTHING, DONE)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of a conversation's repair; each code is ``4 * role + fault`` of a turn."""
    if len(codes) <= PIECE:
        return short_repair(codes)
    steps = [piece_step(codes[k:k + PIECE]) for k in range(0, len(codes), PIECE)]
    while len(steps) > PIECE:
        steps = [joined(steps[k:k + PIECE]) for k in range(0, len(steps), PIECE)]
    return cheapest_path([*steps, END], NOTHING, DONE)


def turn_order(turn: str, text: Column) -> dict[str, Column]:
    """Sort keys of a conversation's turns; equal keys belong to equal turns."""
    return {"at": F.coalesce(F.col(turn).cast("long"), F.lit(NO_TURN)), "role": F.coalesce("role", F.lit(" ")),
            "lead": F.left(text, F.lit(LEAD_LETTERS)), "text_key": F.xxhash64(text)}


ORDER = ["at", "role", "lead", "text_key"]
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def turn_codes(rows: DataFrame) -> DataFrame:
    """``(conv_id, at, role, lead, text_key, n, code, again)``: equal turns once, with their number.

    ``code`` tells role and fault, ``again`` the code of all copies but the first.
    """
    text = F.coalesce("text", F.lit(" "))
    blank, end = F.trim(text, F.lit(BLANKS)) == "", F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    fault = F.when(blank, 2).when(end.isin(*".!?"), 0).otherwise(1)
    turns = (rows.select("conv_id", *(c.alias(n) for n, c in turn_order("turn", text).items()), fault.alias("fault"))
             .groupBy("conv_id", *ORDER, "fault").agg(F.count(F.lit(1)).alias("n")))
    repeated = (turns.filter("fault < 2").groupBy("conv_id", "role", "text_key")
                .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("turns")).filter("turns > 1")
                .select(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("text_key").alias("_key"), "first"))
    same = (F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("text_key") == F.col("_key")))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    later = F.when((F.col("fault") < 2) & (F.col("at") > F.col("first")), 3).otherwise(F.col("fault"))
    return (turns.join(repeated, same, "left")
            .select("conv_id", *ORDER, "n", (role * 4 + later).cast("int").alias("code"),
                    (role * 4 + F.when(F.col("fault") == 2, 2).otherwise(3)).cast("int").alias("again")))


def conversation_edits(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows`` with its faults, their cost and the edits (``audit``).

    Turns are sorted over all partitions, so a long conversation is spread over many
    tasks; a byte for each turn then meets in the task that searches for its edits.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in runs(iter([batch]), ["conv_id"]):
                columns = (part[c].to_pylist() for c in ("code", "again", "n"))
                codes = b"".join(bytes([code]) + bytes([again]) * (n - 1) for code, again, n in zip(*columns))
                turns = sorted(set(part["at"].to_pylist()) - {NO_TURN})
                yield pa.record_batch([part["conv_id"].combine_chunks()[:1], part["place"].combine_chunks()[:1],
                                       pa.array([codes]), pa.array(turns[:1] or [None], pa.int64()),
                                       pa.array(turns[-1:] or [None], pa.int64()), pa.array([len(turns)])],
                                      ["conv_id", "place", "codes", "low", "high", "turns"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in runs(batches, ["conv_id"]):
            codes = b"".join(parts["codes"].to_pylist())
            spans = [s for s in zip(*(parts[c].to_pylist() for c in ("low", "high", "turns"))) if s[2]]
            distinct = sum(s[2] for s in spans) - sum(a[1] == b[0] for a, b in zip(spans, spans[1:]))
            gaps = spans[-1][1] - spans[0][0] + 1 - distinct if spans else 0
            faults = [sum(codes.count(4 * role + fault) for role in range(4)) for fault in (2, 3, 1)]
            legal = {(0, 1), (1, 2), (2, 1)}
            illegal = sum((a // 4, b // 4) not in legal for a, b in zip(codes, codes[1:]))
            cost, audit = cheapest_edits(codes)
            yield pa.record_batch([parts["conv_id"].combine_chunks()[:1], *(pa.array([x]) for x in (gaps, *faults, illegal, cost, audit))],
                                  ["conv_id", *COUNTS, "audit"])

    conv = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"
    turns = turn_codes(rows)
    placed = (turns.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
              .select("conv_id", "at", "n", "code", "again", F.monotonically_increasing_id().alias("place")))
    parts = placed.mapInArrow(encode, f"{conv}, place long, codes binary, low long, high long, turns long")
    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(search, f"{conv}, {', '.join(f'{c} long' for c in COUNTS)}, audit string"))


class Editor:
    """Applies the letters of an audit to a conversation's turns, one at a time."""

    def __init__(self, audit: str):
        self.letters, self.state = iter(audit), NOTHING

    def turn(self, role: str | None, text: str | None) -> Iterator[tuple[str, str]]:
        """Inserted turns before this one, and this one unless it is deleted."""
        for letter in self.letters:
            new = INSERTED[self.state]
            if letter != "I":
                break
            self.state = AFTER[new[0]]
            yield new, ""
        if letter != "D":
            kept = role if letter == "K" else new
            self.state = AFTER[kept[0]]
            yield kept, text

    def end(self) -> Iterator[tuple[str, str]]:
        for _ in self.letters:
            new = INSERTED[self.state]
            self.state = AFTER[new[0]]
            yield new, ""


def edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, tuple[str, str] | None]]:
    """Each conversation's report, followed by its repaired turns one by one."""
    editor, current = None, None
    for batch in batches:
        columns = (batch.column(c) for c in ("conv_id", "is_turn", "role", "text"))
        for k, (conv, is_turn, role, text) in enumerate(zip(*columns)):
            if editor is None or conv.as_py() != current:
                if editor:
                    yield from ((None, turn) for turn in editor.end())
                report = batch.slice(k, 1).select(["conv_id", *COUNTS, "audit"]).to_pylist()[0]
                current, editor = report["conv_id"], Editor(report["audit"] or "")
                yield report, None
            if is_turn.as_py():
                yield from ((None, turn) for turn in editor.turn(role.as_py(), text.as_py()))
    if editor:
        yield from ((None, turn) for turn in editor.end())


def turns_with_edits(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    """The turns of each conversation in order, behind a row with its edits.

    Conversations of ``ids`` without turns have a row without edits.
    """
    text = F.coalesce("text", F.lit(" "))
    turns = rows.select("conv_id", *(c.alias(n) for n, c in turn_order("turn", text).items()), text.alias("text"),
                        F.lit(1).alias("is_turn"))
    every = conversation_edits(rows).withColumn("is_turn", F.lit(0)).unionByName(turns, allowMissingColumns=True)
    if ids is not None:
        # Between the edits and the turns, so that it only opens conversations that have neither.
        every = every.unionByName(ids.select("conv_id").distinct().withColumns({"is_turn": F.lit(0), "at": F.lit(NO_TURN)}),
                                  allowMissingColumns=True)
    return every.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("at"), *ORDER[1:])


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)``: the repaired turns of every conversation, numbered from 0.

    ``rows`` has these columns too.  Turns are taken by number, null first, and
    those of one number by role and text.  Null roles and texts count as one space.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, conv, place = [], None, 0
        for report, turn in edited_turns(batches):
            if report:
                conv, place = report["conv_id"], 0
                continue
            held.append({"conv_id": conv, "turn": place, "role": turn[0], "text": turn[1]})
            place += 1
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    out = StructType([rows.schema["conv_id"], StructField("turn", LongType()), StructField("role", StringType()),
                      StructField("text", StringType())])
    schema = to_arrow_schema(out)
    return turns_with_edits(rows, None).mapInArrow(repair, out)


def repair_report(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)`` for each conversation.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    don't follow one another.  A turn counts for its first fault: blank, repeated
    or cut off.  The digest is that of the repaired ``role:text`` lines; they pass
    through one by one, however long the conversation is.  Conversations of
    ``ids`` that have no rows have zeros, no edits and the digest of nothing.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def line() -> pa.RecordBatch:
            values = [current["conv_id"], *(current[c] or 0 for c in COUNTS), current["audit"] or "", total.hexdigest()]
            return pa.RecordBatch.from_pylist([dict(zip(out.names, values))], schema)

        current, total, between = None, hashlib.sha256(), b""
        for report, turn in edited_turns(batches):
            if report:
                if current:
                    yield line()
                current, total, between = report, hashlib.sha256(), b""
            else:
                total.update(between + f"{turn[0]}:{turn[1]}".encode())
                between = b"\n"
        if current:
            yield line()

    out = StructType([rows.schema["conv_id"], *(StructField(c, LongType()) for c in COUNTS),
                      StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    schema = to_arrow_schema(out)
    return turns_with_edits(rows, ids).mapInArrow(digest, out)
