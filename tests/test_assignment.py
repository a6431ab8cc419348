"""Purchases assigned to orders against a plain ranking of all pairs. All rows here are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from eventide.operators.assignment import assign_orders, assignment_rows, nearest_pairs
from eventide.operators.purchases import all_product_orders
from eventide.schemas import TABLES

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)


def ranked_pairs(points):
    """Take the best of all pairs again and again."""
    events = [i for i, p in enumerate(points) if not p[1]]
    orders = [i for i, p in enumerate(points) if p[1]]
    rank = lambda e, o: (abs(points[e][0] - points[o][0]), points[e][0], points[e][2], points[o][0], points[o][2])
    used, out = set(), set()
    for e, o in sorted(((e, o) for e in events for o in orders), key=lambda pair: rank(*pair)):
        if not {e, o} & used:
            used |= {e, o}
            out.add((e, o))
    return out


def random_points(rng, span):
    n = rng.randrange(30)
    return [(rng.randrange(span), rng.random() < rng.choice([0.2, 0.5]), (i,)) for i in rng.sample(range(100), n)]


def test_nearest_pairs_equal_the_ranking_of_all_pairs():
    rng = random.Random(1)
    for _ in range(2000):
        points = random_points(rng, rng.choice([5, 30, 1000]))
        assert set(nearest_pairs(points)) == ranked_pairs(points)


def test_a_slice_settles_only_what_holds_for_the_whole():
    rng = random.Random(2)
    settled = 0
    for _ in range(2000):
        points = random_points(rng, rng.choice([20, 60, 1000]))
        low, high = sorted(rng.randrange(1000) % (max(p[0] for p in points) + 2) for _ in range(2)) if points else (0, 0)
        inside = [i for i, p in enumerate(points) if low <= p[0] < high]
        found = {(inside[e], inside[o]) for e, o in nearest_pairs([points[i] for i in inside], low, high)}
        assert found <= ranked_pairs(points)
        settled += len(found)
    assert settled > 500


@pytest.mark.parametrize("large_day", [0, 25, 100_000])
def test_assignment_of_tables(spark, large_day):
    rng = random.Random(3)
    at = lambda: START + dt.timedelta(seconds=rng.choice([rng.randrange(2 * 86_400), 600 * rng.randrange(288)]))
    user = lambda: rng.choice([1, 1, 1, 2, 3, 4])
    events = [(at(), user(), f"s{rng.randrange(5)}", rng.choice(["purchase", "purchase", "quote"]), "web", 0) for _ in range(150)]
    events += events[:20]
    orders = {
        p: [(rng.randrange(25), user(), at(), "Acme", Decimal(rng.randrange(99)), 0, Decimal(0), "issued", seq) for seq in range(40)]
        for p in ("third", "body")
    }
    latest = {}
    for product, rows in orders.items():
        for r in rows:
            latest[product, r[0], r[1]] = (r[2], r[4])
    want = set()
    for u in range(1, 5):
        for day in {e[0].date() for e in events}:
            own = sorted({(e[0], e[2]) for e in events if e[1] == u and e[3] == "purchase" and e[0].date() == day})
            sold = [(p, i, t, price) for (p, i, buyer), (t, price) in latest.items() if buyer == u and t.date() == day]
            points = [(t.timestamp(), False, (s,)) for t, s in own] + [(t.timestamp(), True, (p, i)) for p, i, t, _ in sold]
            pairs = dict(ranked_pairs(points))
            want |= {(u, s, t, *(sold[pairs[k] - len(own)] if k in pairs else (None,) * 4)) for k, (t, s) in enumerate(own)}
    tagged = all_product_orders({p: spark.createDataFrame(rows, TABLES[f"{p}_order"]) for p, rows in orders.items()})
    rows = assignment_rows(spark.createDataFrame(events, TABLES["user_events"]), tagged)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # groups reach over several batches
    try:
        found = assign_orders(rows, large_day).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    aware = lambda t: t and t.astimezone(UTC)
    got = [(r[0], r[1], aware(r[2]), r[3], r[4], aware(r[5]), r[6]) for r in found]
    assert len(got) == len(want) and set(got) == want
