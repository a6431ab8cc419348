"""Assigning purchase events to orders one to one, nearest in time first.

The pairs of one user and UTC day are ranked by distance in time, and the best pair
whose event and order are both free is taken until none is left. On a
timeline such a pair always stands side by side among the free rows, so a heap of
neighbours finds it without listing all pairs.

A user with very many rows on a day is solved in slices of time first. A
slice settles only pairs that nothing outside it could beat; the rest goes on to
wider slices, and at last to the whole day.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import utc_date
from eventide.operators.dedup import latest_by_key
from eventide.operators.purchases import purchase_events

EVENT_COLUMNS = ("session_id", "event_time")
ORDER_COLUMNS = ("product_type", "order_id", "order_time", "price")
ASSIGNED_COLUMNS = ("user_id", *EVENT_COLUMNS, *ORDER_COLUMNS)
_GROUP = ["user_id", "_paired", "_part"]
#: Rows of one user and day from which on slices of time are solved first.
LARGE_DAY = 100_000
#: Widths of these slices in seconds.
SLICE_SECONDS = (60, 3600)


def nearest_pairs(points: Sequence[tuple], low: float = float("-inf"), high: float = float("inf")) -> list[tuple[int, int]]:
    """Indices (event, order) of the pairs taken; ``points`` are (time, is_order, rank among equals).

    Other points may lie before ``low`` and after ``high``. A pair is left open if one
    of them, or a point that is itself left open, could be nearer to it.
    """
    times, is_order, rows = [], [], []
    for i in sorted(range(len(points)), key=points.__getitem__):
        if not times or (times[-1], is_order[-1]) != points[i][:2]:
            times.append(points[i][0])
            is_order.append(points[i][1])
            rows.append([])
        rows[-1].append(i)
    for same in rows:
        same.reverse()  # the first is taken from the end
    before, after = list(range(-1, len(times) - 1)), list(range(1, len(times) + 1))
    heap: list[tuple] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < len(times) and is_order[i] != is_order[j]:
            event, order = (i, j) if is_order[j] else (j, i)
            heapq.heappush(heap, (times[j] - times[i], times[event], times[order], i, j))

    for i in range(len(times) - 1):
        offer(i, i + 1)
    pairs = []
    while heap:
        distance, _, _, i, j = heapq.heappop(heap)
        if not rows[i] or after[i] != j:
            continue
        near_low, near_high = times[i] - low <= distance, high - times[j] <= distance
        if near_low or near_high:
            low = max(low, times[j]) if near_low else low
            high = min(high, times[i]) if near_high else high
            continue
        event, order = (i, j) if is_order[j] else (j, i)
        while rows[event] and rows[order]:
            pairs.append((rows[event].pop(), rows[order].pop()))
        for used in (i, j):
            if not rows[used]:
                left, right = before[used], after[used]
                if left >= 0:
                    after[left] = right
                if right < len(times):
                    before[right] = left
                offer(left, right)
    return pairs


def _pair_groups(rows: pa.Table, seconds: int | None) -> pa.Table:
    """Join the free events and orders of each group where they pair; ``rows`` holds whole groups, one after the other."""
    groups = list(zip(*(rows[c].to_pylist() for c in _GROUP)))
    session, product, order = (rows[c].to_pylist() for c in ("session_id", "product_type", "order_id"))
    event_at, order_at = (rows[c].cast(pa.int64()).to_pylist() for c in ("event_time", "order_time"))
    partner: dict[int, int] = {}
    for (_, paired, part), members in groupby(range(len(groups)), key=groups.__getitem__):
        if paired:
            continue
        free = list(members)
        points = [(event_at[i], False, (session[i],)) if order_at[i] is None else (order_at[i], True, (product[i], order[i])) for i in free]
        bounds = (part * seconds * 1_000_000, (part + 1) * seconds * 1_000_000) if seconds else ()
        partner |= {free[e]: free[o] for e, o in nearest_pairs(points, *bounds)}
    taken = set(partner.values())
    kept = [i for i in range(len(groups)) if i not in taken]
    events = rows.select(["user_id", *EVENT_COLUMNS]).take(pa.array(kept, pa.int64()))
    orders = rows.select(list(ORDER_COLUMNS)).take(pa.array([partner.get(i, i) for i in kept], pa.int64()))
    return pa.table([*events.columns, *orders.columns], names=list(ASSIGNED_COLUMNS))


def _solve(rows: DataFrame, seconds: int | None) -> DataFrame:
    """Pair the free rows of each user and slice, or day; rows already paired only pass through."""
    paired = F.col("event_time").isNotNull() & F.col("order_time").isNotNull()
    width = F.when(paired, SLICE_SECONDS[0]).otherwise(seconds or 86_400)
    part = F.floor(F.unix_seconds(F.coalesce("event_time", "order_time")) / width)
    keyed = rows.select(*ASSIGNED_COLUMNS, paired.alias("_paired"), part.alias("_part"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = list(zip(*(batch[c].to_pylist() for c in _GROUP)))
            start = bisect_left(groups, groups[-1])  # the last group may go on in the next batch
            if start or (held and tuple(held[0][c][0].as_py() for c in _GROUP) != groups[0]):
                yield from _pair_groups(pa.Table.from_batches([*held, batch.slice(0, start)]), seconds).to_batches()
                held = []
            held.append(batch.slice(start))
        if held:
            yield from _pair_groups(pa.Table.from_batches(held), seconds).to_batches()

    return keyed.repartition(*_GROUP).sortWithinPartitions(*_GROUP).mapInArrow(solve, rows.select(*ASSIGNED_COLUMNS).schema)


def assignment_rows(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct purchase events and current orders on the days a user bought something, with their numbers that day.

    ``orders`` holds every version of the tagged product orders; the latest version of
    each order and user counts.
    """
    current = latest_by_key(orders, ["product_type", "order_id", "user_id"], ["load_seq"]).select("user_id", *ORDER_COLUMNS)
    bought = purchase_events(events).select("user_id", *EVENT_COLUMNS).distinct()
    rows = bought.unionByName(current, allowMissingColumns=True).withColumn("_day", utc_date(F.coalesce("event_time", "order_time")))
    sizes = rows.groupBy("user_id", "_day").agg(F.count("event_time").alias("n_events"), F.count("order_time").alias("n_orders"))
    return rows.join(sizes.where("n_events > 0"), ["user_id", "_day"]).select(*ASSIGNED_COLUMNS, "n_events", "n_orders")


def assign_orders(rows: DataFrame, large_day: int = LARGE_DAY) -> DataFrame:
    """One row per purchase event with the order it is assigned, or nulls.

    ``rows`` come from ``assignment_rows`` and are read several times, so pass a stored table. No
    order is given twice. Ties in distance go to the earlier event, then the
    smaller session, the earlier order, product and order id.
    """
    met = rows.where(F.col("n_orders") > 0)
    is_large = F.col("n_events") + F.col("n_orders") > large_day
    solved = _solve(met.where(~is_large), None)
    large = met.where(is_large)
    if not large.isEmpty():
        for seconds in SLICE_SECONDS:
            large = _solve(large, seconds)
        solved = solved.unionAll(_solve(large, None))
    alone = rows.where(F.col("n_orders") == 0).select(*ASSIGNED_COLUMNS)
    return alone.unionAll(solved.where(F.col("event_time").isNotNull()))
