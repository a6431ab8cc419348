r"""Repair of damaged conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Its messages may be kept (cost 0), given the role
user or assistant (1) or deleted (2), and empty turns may be inserted anywhere
(5). Blank and repeated messages have to go; a message that breaks off adds 5
unless it is deleted. Of the cheapest repairs, the one whose edits read first in
ASCII order wins.

The edits are arcs of a lattice: one column for each message, and in it one node
for each thing that the last turn can be (``STATES``). An auction finds the
shortest path: nodes have prices, and a path grows from its start towards the
neighbour that is cheapest by arc and price, or raises the price of its last
node and draws back. In the end the prices tell which arcs lie on shortest
paths, and the least edits are read off along them.

No task sees a whole conversation. Messages are numbered by a distributed sort
and cut into pieces of ``PIECE``. The shortest paths through a piece, from each
state to each, are arcs of the next lattice, again in pieces, until one is left.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the last turn can be: none yet, system, user, assistant.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
#: Messages (or pieces of the level below) that one lattice spans.
PIECE = 32
VISIBLE = r"[^\x20\x09-\x0D]"

#: Edits in the order that breaks ties. I and R make a user turn, J and S an assistant turn.
DELETE, INSERT, KEEP, ROLE = "D", {USER: "I", ASSISTANT: "J"}, "K", {USER: "R", ASSISTANT: "S"}
KEEP_COST, ROLE_COST, DELETE_COST, INSERT_COST, BROKEN_COST = 0, 1, 2, 5, 5

Arcs = dict[tuple[int, int], list[tuple[str, int, tuple[int, int]]]]
#: The cheapest way through a piece for each pair of states: its edits and their cost.
Ways = dict[tuple[int, int], tuple[str, int]]


def _next_turn(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _arcs(column: int, message: str) -> Arcs:
    """The edits at one message: ``d`` has to go, others are the initial of their role, in upper case if they break off."""
    arcs: Arcs = {}
    for state in STATES:
        turn = _next_turn(state)
        arcs[column, state] = out = [(DELETE, DELETE_COST, (column + 1, state)), (INSERT[turn], INSERT_COST, (column, turn))]
        if message == "d":
            continue
        broken = BROKEN_COST if message.isupper() else 0
        out.append((ROLE[turn], ROLE_COST + broken, (column + 1, turn)))
        own = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(message.lower())
        if own == turn or (own, state) == (SYSTEM, START):
            out.append((KEEP, KEEP_COST + broken, (column + 1, own)))
    return arcs


def shortest(arcs: Arcs, starts: list[tuple[int, int]], end: tuple[int, int]) -> dict[tuple[int, int], tuple[str, int]]:
    """Cost and first labels in ASCII order of the shortest paths from each start that reaches ``end``.

    Every cycle must have a positive cost, and no path's labels may begin those of another.
    """
    arcs = _leading_to(arcs, end)
    price = defaultdict(int)
    found = {}
    for start in starts:
        if start != end and start not in arcs:
            continue
        path = [start]
        while path[-1] != end:
            node = path[-1]
            best, nearest = min((cost + price[to], to) for _, cost, to in arcs[node])
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(nearest)
        found[start] = price[start]
    # prices never pass the distance to the end, so an arc that makes up the whole difference is on a shortest path
    tight = {node: [arc for arc in out if price[node] == arc[1] + price[arc[2]]] for node, out in arcs.items()}
    tight = _leading_to(tight, end)
    paths = {}
    for start, cost in found.items():
        node, labels = start, []
        while node != end:
            label, _, node = min(tight[node])
            labels.append(label)
        paths[start] = "".join(labels), cost
    return paths


def _leading_to(arcs: Arcs, end: tuple[int, int]) -> Arcs:
    """The arcs from which ``end`` can be reached."""
    before = defaultdict(list)
    for node, out in arcs.items():
        for _, _, to in out:
            before[to].append(node)
    reached, open_ = {end}, [end]
    while open_:
        new = set(before[open_.pop()]) - reached
        reached |= new
        open_ += new
    kept = {node: [arc for arc in out if arc[2] in reached] for node, out in arcs.items() if node in reached and node != end}
    return {node: out for node, out in kept.items() if out}


@lru_cache(maxsize=100_000)
def through_messages(messages: str, first: bool) -> Ways:
    """The ways through one piece of a conversation; the ``first`` piece is entered at its start only."""
    arcs: Arcs = {}
    for column, message in enumerate(messages):
        arcs |= _arcs(column, message)
    return _through(arcs, len(messages), first)


def through_pieces(pieces: list[Ways], first: bool) -> Ways:
    """The ways through neighbouring pieces, from the ways through each."""
    arcs: Arcs = defaultdict(list)
    for column, ways in enumerate(pieces):
        for (state, to), (labels, cost) in ways.items():
            arcs[column, state].append((labels, cost, (column + 1, to)))
    return _through(arcs, len(pieces), first)


def _through(arcs: Arcs, columns: int, first: bool) -> Ways:
    starts = [(0, state) for state in ((START,) if first else STATES)]
    return {(start[1], to): way for to in STATES for start, way in shortest(arcs, starts, (columns, to)).items()}


def finished(ways: Ways) -> tuple[str, int]:
    """Edits and cost of a whole conversation, with the turns that its end still lacks."""
    ends = {START: "", ASSISTANT: "", USER: "J", SYSTEM: "IJ"}
    closed = [(cost + INSERT_COST * len(ends[to]), labels + ends[to]) for (_, to), (labels, cost) in ways.items()]
    cost, labels = min(closed)
    return labels, cost


def _numbered(messages: DataFrame) -> DataFrame:
    """``messages`` in one order of conversations and turns, with their ``place`` in it, counted without gaps."""
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text"]
    placed = messages.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    sizes = {r["part"]: r["n"] for r in placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    before, starts = 0, []
    for p in range(max(sizes, default=0) + 1):
        starts.append(before)
        before += sizes.get(p, 0)
    return placed.withColumn("place", F.get(F.lit(starts), part.cast("int")) + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))


def find_faults(messages: DataFrame) -> DataFrame:
    """``messages`` (``conv_id``, ``turn``, ``role``, ``text``) with the first ``fault`` of each, and its number ``at``.

    The fault is ``blank`` (no visible character), ``duplicate`` (role and text
    occur earlier in the conversation), ``truncated`` (the last visible character
    ends no sentence) or null. ``at`` counts from 0 in the order of turns, null
    turns first; equal turns are ordered by role and text. Null roles and texts
    become one space; messages without ``conv_id`` form one conversation.
    """
    columns = ["conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))]
    placed = _numbered(messages.select(*columns)).withColumn("said", F.md5("text"))
    first = placed.groupBy("conv_id", "role", "said").agg(F.min("place").alias("first"))
    start = placed.groupBy("conv_id").agg(F.min("place").alias("start"))
    a, b, c = placed.alias("a"), first.alias("b"), start.alias("c")
    same = F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.role") == F.col("b.role")) & (F.col("a.said") == F.col("b.said"))
    joined = a.join(b, same).join(c, F.col("a.conv_id").eqNullSafe(F.col("c.conv_id")))
    fault = (
        F.when(~F.col("text").rlike(VISIBLE), "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return joined.select("a.conv_id", "turn", "a.role", "text", fault.alias("fault"), (F.col("place") - F.col("start")).alias("at")).checkpoint()


def cheapest_edits(faults: DataFrame) -> DataFrame:
    """``conv_id``, the ``edits`` of the cheapest repair, their ``cost`` and the ``illegal`` neighbours before it.

    ``faults`` is what ``find_faults`` returns. Edits are letters: D deletes, K
    keeps, I and J insert a user or an assistant turn, R and S give that role.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    shown = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    piece = F.floor(F.col("at") / PIECE).alias("piece")
    rows = F.sort_array(F.collect_list(F.struct("at", shown.alias("shown"), known.alias("initial"))))
    pieces = faults.groupBy("conv_id", piece).agg(rows.alias("rows")).select(
        "conv_id",
        "piece",
        F.array_join(F.transform("rows", lambda r: r["shown"]), "").alias("shown"),
        F.array_join(F.transform("rows", lambda r: r["initial"]), "").alias("initials"),
    )
    kind = "array<struct<state:int,to:int,edits:string,cost:bigint>>"

    def listed(ways: Ways) -> list[dict]:
        return [{"state": s, "to": t, "edits": labels, "cost": cost} for (s, t), (labels, cost) in ways.items()]

    def read(ways: list[dict]) -> Ways:
        return {(w["state"], w["to"]): (w["edits"], w["cost"]) for w in ways}

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [listed(through_messages(s, p == 0)) for p, s in zip(batch["piece"].to_pylist(), batch["shown"].to_pylist())]
            yield _batch(solved_schema, [batch["conv_id"], batch["piece"], ways])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = []
            for piece, parts in zip(batch["piece"].to_pylist(), batch["parts"].to_pylist()):
                ways.append(parts[0]["ways"] if len(parts) == 1 else listed(through_pieces([read(p["ways"]) for p in parts], piece == 0)))
            yield _batch(solved_schema, [batch["conv_id"], batch["piece"], ways])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [finished(read(w)) for w in batch["ways"].to_pylist()]
            yield _batch(["conv_id", "edits", "cost"], [batch["conv_id"], [e for e, _ in ends], pa.array([c for _, c in ends], pa.int64())])

    solved_schema = ["conv_id", "piece", "ways"]
    id_type = faults.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, piece bigint, ways {kind}"
    solved = pieces.select("conv_id", "piece", "shown").mapInArrow(solve, schema)
    longest = faults.agg(F.max("at")).first()[0] or 0
    for _ in range(math.ceil(math.log(longest // PIECE + 1, PIECE) - 1e-9)):
        parts = F.sort_array(F.collect_list(F.struct("piece", "ways"))).alias("parts")
        solved = solved.groupBy("conv_id", F.floor(F.col("piece") / PIECE).alias("piece_")).agg(parts).withColumnRenamed("piece_", "piece").mapInArrow(merge, schema)
    ends = solved.select("conv_id", "ways").mapInArrow(finish, f"conv_id {id_type}, edits string, cost bigint")
    return ends.join(_illegal(pieces), ends["conv_id"].eqNullSafe(F.col("id"))).drop("id")


def _illegal(pieces: DataFrame) -> DataFrame:
    """Per conversation (``id``), how many neighbours can't follow each other: within pieces and where they meet."""

    def bad(pair: Column) -> Column:
        return (~pair.isin("su", "ua", "au")).cast("long")

    pairs = F.when(F.length("initials") > 1, F.sequence(F.lit(1), F.length("initials") - 1)).otherwise(F.array().cast("array<int>"))
    inside = F.aggregate(pairs, F.lit(0).cast("long"), lambda n, i: n + bad(F.substring("initials", i, F.lit(2))))
    edges = F.array(
        F.struct(F.col("piece").alias("border"), F.lit(1).alias("side"), F.substring("initials", 1, 1).alias("initial"), inside.alias("inside")),
        F.struct((F.col("piece") + 1).alias("border"), F.lit(0).alias("side"), F.substring("initials", -1, 1).alias("initial"), F.lit(0).cast("long").alias("inside")),
    )
    met = pieces.select(F.col("conv_id").alias("id"), F.explode(edges).alias("e")).groupBy("id", "e.border").agg(
        F.sum("e.inside").alias("inside"),
        F.concat(F.max(F.when(F.col("e.side") == 0, F.col("e.initial"))), F.max(F.when(F.col("e.side") == 1, F.col("e.initial")))).alias("pair"),
    )
    return met.groupBy("id").agg(F.sum(F.col("inside") + F.coalesce(bad(F.col("pair")), F.lit(0))).alias("illegal"))


def _batch(names: list[str], values: list) -> pa.RecordBatch:
    return pa.record_batch([v if isinstance(v, pa.Array) else pa.array(v, _WAYS if n == "ways" else None) for n, v in zip(names, values)], names)


_WAYS = pa.list_(pa.struct([("state", pa.int32()), ("to", pa.int32()), ("edits", pa.string()), ("cost", pa.int64())]))


def repaired_messages(faults: DataFrame, edits: DataFrame) -> DataFrame:
    """The messages after the repair: ``conv_id``, ``at``, ``nth`` (their order), ``turn``, ``role`` and ``text``.

    Inserted turns stand before the message numbered ``at``, have an empty text
    and no ``turn``.
    """
    steps = F.posexplode(F.regexp_extract_all("edits", F.lit("[IJ]*[DKRS]|[IJ]+$"), F.lit(0))).alias("at_", "step")
    steps = edits.select(F.col("conv_id").alias("id"), steps)
    joined = steps.join(faults, steps["id"].eqNullSafe(faults["conv_id"]) & (F.col("at_") == F.col("at")), "left")
    each = joined.select("id", "at_", "turn", "role", "text", F.posexplode(F.split("step", "")).alias("nth", "edit")).where("edit not in ('', 'D')")
    inserted = F.col("edit").isin("I", "J")
    role = F.when(F.col("edit").isin("I", "R"), "user").when(F.col("edit").isin("J", "S"), "assistant").otherwise(F.col("role"))
    return each.select(
        F.col("id").alias("conv_id"),
        F.col("at_").cast("long").alias("at"),
        "nth",
        F.when(~inserted, F.col("turn")).alias("turn"),
        role.alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


def text_digests(messages: DataFrame) -> DataFrame:
    """Per conversation, the SHA-256 of its ``role:text`` lines, hashed message by message as they stream past."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conv != current:
                    if digest is not None:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.record_batch([pa.array(ids, batch.schema.field("conv_id").type), pa.array(digests, pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([current], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    lines = messages.select("conv_id", "at", "nth", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "nth").select("conv_id", "line")
    return ordered.mapInArrow(run, f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: its faults, and what the cheapest repair does.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the messages by their first fault, ``illegal`` neighbours whose
    roles can't follow each other. ``audit`` lists the edits (D, I, K, R) and
    ``repaired_sha256`` digests the result. Conversations without messages have
    zeros, no edits and the digest of an empty text. A digest is one value over a
    whole conversation, so one task reads it, as a stream.
    """
    faults = find_faults(messages)
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
    )
    edits = cheapest_edits(faults).checkpoint()
    digests = text_digests(repaired_messages(faults, edits))
    report = conversations.select("conv_id").distinct()
    for part in (counts, edits, digests):
        report = report.join(part.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    zeros = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select(
        "conv_id",
        *zeros,
        F.translate(F.coalesce("edits", F.lit("")), "JS", "IR").alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
