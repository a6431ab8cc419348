"""Conversation repair against an exhaustive search. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from eventide.llm.conversation_repair import finished, repair_report, through_messages, through_pieces

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\v\f\r"


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, str]:
    """Cost, audit and repaired text by uniform-cost search over whole repairs; rows are (role, text, fault)."""
    heap = [(0, "", 0, 0, ())]
    seen = set()
    while heap:
        cost, audit, at, state, out = heapq.heappop(heap)
        if at == len(rows) and state in (0, 3):
            return cost, audit, "\n".join(out)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        turn, name = (3, "assistant") if state == 2 else (2, "user")
        heapq.heappush(heap, (cost + 5, audit + "I", at, turn, (*out, f"{name}:")))
        if at == len(rows):
            continue
        role, text, fault = rows[at]
        heapq.heappush(heap, (cost + 2, audit + "D", at + 1, state, out))
        if fault in ("blank", "duplicate"):
            continue
        more = 5 if fault == "truncated" else 0
        heapq.heappush(heap, (cost + 1 + more, audit + "R", at + 1, turn, (*out, f"{name}:{text}")))
        to = {"s": 1, "u": 2, "a": 3}.get(role[:1])
        if to == turn or (to == 1 and state == 0):
            heapq.heappush(heap, (cost + more, audit + "K", at + 1, to, (*out, f"{role}:{text}")))
    raise AssertionError("no repair")


def expected(rows: list[tuple]) -> tuple:
    """The report's row for one conversation, by plain loops."""
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faulty = set(), []
    for _, role, text in rows:
        shown = text.rstrip(WHITE)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faulty.append((role, text, fault))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, text = cheapest(faulty)
    faults = [sum(f == kind for _, _, f in faulty) for kind in ("blank", "duplicate", "truncated")]
    return gaps, *faults, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def compare(spark, rows: list[tuple], more_ids=()) -> None:
    """The report on ``rows`` equals what plain loops find."""
    messages = spark.createDataFrame(rows, SCHEMA)
    ids = sorted({r[0] for r in rows} | set(more_ids), key=lambda i: (i is not None, i))
    found = {r[0]: r for r in repair_report(messages, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()}
    assert set(found) == set(ids)
    for i in ids:
        r = found[i]
        own = (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"], r["repaired_sha256"])
        assert own == expected([x[1:] for x in rows if x[0] == i]), i


def test_random_conversations(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Well", "", " \t", None, "Why?", "a.", "b.", "c. ", "d"]
    roles = ["user", "assistant", "system", "tool", None, "user", "assistant"]
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, rng.choice([None, turn, turn, turn, turn // 2]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}."))
    rows += rows[:40]
    compare(spark, rows, more_ids=[1000])


def test_long_conversations_span_several_levels_of_pieces(spark):
    rng = random.Random(6)
    rows = []
    for conv, size in [(1, 31), (2, 32), (3, 33), (4, 1100)]:
        for turn in range(size):
            role = "user" if turn % 2 == 0 else "assistant"
            rows.append((conv, turn, rng.choice([role, role, role, "user"]), f"{turn}" + rng.choice([".", ".", ".", ""])))
    rows += [(None, 0, "user", "Hello."), (None, 1, "assistant", "x" * 200_000)]
    compare(spark, rows)


def test_no_messages(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none).count() == 0
    row = repair_report(none, spark.createDataFrame([(7,)], "conv_id long")).first()
    assert tuple(row) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


@pytest.mark.parametrize("cut", [1, 2, 5])
def test_pieces_give_the_same_repair_as_the_whole(cut):
    rng = random.Random(cut)
    for _ in range(60):
        shown = "".join(rng.choice("dsuaxSUAX") for _ in range(12))
        pieces = [through_messages(shown[i : i + cut], i == 0) for i in range(0, 12, cut)]
        assert finished(through_pieces(pieces, True)) == finished(through_messages(shown, True))
