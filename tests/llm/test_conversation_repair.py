import hashlib
import heapq
import itertools
import random
import re

import pytest

from quarry.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, n long, code string, audit string"
LEGAL = re.compile("(s?(ua)+)?")


def faults(turns):
    """First fault of each ``(role, text)``."""
    out, seen = [], set()
    for role, text in turns:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        blank = not body.lstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if blank else "duplicate" if (role, text) in seen else "fine" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def moves(turns, found, k, roles):
    """Every edit at turn ``k``, whatever it leads to: letter, cost, turns done, new role and text."""
    for role in ("user", "assistant"):
        yield "I", 2, k, (role, "")
    if k < len(turns):
        cut = found[k] == "truncated"
        yield "D", 3, k + 1, None
        if found[k] in ("fine", "truncated"):
            yield "K", int(cut), k + 1, turns[k]
            for role in ("user", "assistant"):
                yield "R", 2 + cut, k + 1, (role, turns[k][1])


def cheapest_by_trying_all(turns):
    """Cost, letters and repaired turns by uniform-cost search over whole outputs; keeps only prefixes of legal ones."""
    found = faults(turns)
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, k, out = heapq.heappop(queue)
        initials = "".join(r[0] for r, _ in out)
        if k == len(turns) and LEGAL.fullmatch(initials):
            return cost, audit, out
        state = (k, initials[-1:], bool(initials))
        if state in done:
            continue
        done.add(state)
        for letter, more, on, turn in moves(turns, found, k, initials):
            after = initials + turn[0][0] if turn else initials
            if LEGAL.fullmatch(after) or LEGAL.fullmatch(after + "a") or LEGAL.fullmatch(after + "ua"):
                heapq.heappush(queue, (cost + more, audit + letter, on, (*out, turn) if turn else out))


def codes(turns):
    return bytes(4 * ("sua".find(role[:1]) if role[:1] in "sua" and role else 3) + cr.FAULTS.index(fault)
                 for (role, _), fault in zip(turns, faults(turns)))


# Made up for the test: short turns with and without an end.
TEXTS = ["Yes.", "Why?", "and then", " ", "", "Go!\n"]


def test_short_conversations_equal_trying_all_edits():
    kinds = [(role, text) for role in ("system", "user", "assistant", "tool") for text in ("Yes.", "cut", "")]
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            assert cr.cheapest_edits(codes(turns)) == cheapest_by_trying_all(turns)[:2], turns


def test_pieces_of_long_conversations_join_to_the_same_edits(monkeypatch):
    rng = random.Random(2)
    monkeypatch.setattr(cr, "PIECE", 3)
    for n in [5, 9, 10, 28, 60] * 8:
        turns = [(rng.choice(["system", "user", "assistant", "user", "tool"]), rng.choice(TEXTS) + str(k) * rng.randint(0, 1) + rng.choice([".", ""]))
                 for k in range(n)]
        assert cr.cheapest_edits(codes(turns)) == cheapest_by_trying_all(turns)[:2]


def test_many_turns_of_one_role_take_linear_time():
    cost, audit = cr.cheapest_edits(bytes([4]) * 20000)
    assert cost == 20000 and len(audit) == 20000


def conversations():
    rng = random.Random(8)
    rows = []
    for conv in [None, *range(150)]:
        for k in range(rng.choice([1, 2, 5, 8])):
            turn = rng.choice([k, k, k, k + 1, None])
            rows.append((conv, turn, rng.choice(["system", "user", "assistant", "user", "assistant", None]), rng.choice([*TEXTS, None])))
    rows += [(900, k, ("user", "assistant")[k % 2], f"Turn {k}." if k % 7 else "Again.") for k in range(700)]
    rows += [(900, 33, "user", "Same.")] * 40 + [(901, 0, "user", "Long " * 30000)]
    rng.shuffle(rows)
    return [(*row, 1, "x", "y") for row in rows]


@pytest.fixture(scope="module")
def repaired():
    """For each conversation: report and repaired turns."""
    by_conv, out = {}, {}
    for conv, turn, role, text, *_ in conversations():
        by_conv.setdefault(conv, []).append((turn is not None, turn or 0, role or " ", text if text is not None else " "))
    for conv, rows in by_conv.items():
        numbers = {r[1] for r in rows if r[0]}
        turns = [r[2:] for r in sorted(rows)]
        found = faults(turns)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, kept = cheapest_by_trying_all(turns)
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out[conv] = (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), kept
    return out


def test_reports_equal_a_search_over_whole_conversations(spark, repaired):
    rows = spark.createDataFrame(conversations(), SCHEMA)
    ids = spark.createDataFrame([(5,), (5,), (7000,)], "conv_id long")
    got = {r["conv_id"]: tuple(r)[1:] for r in cr.repair_report(rows, ids).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {conv: report for conv, (report, _) in repaired.items()} | {7000: nothing}


def test_repaired_turns(spark, repaired):
    rows = cr.repaired_conversations(spark.createDataFrame(conversations(), SCHEMA)).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r["turn"]):
        got.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert got == {conv: list(kept) for conv, (_, kept) in repaired.items() if kept}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert cr.repair_report(none).count() == 0 and cr.repaired_conversations(none).count() == 0
