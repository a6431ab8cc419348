"""Quota breaches, topic alerts and chunked snapshots against plain loops. All rows here are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from eventide.operators import governance as G
from eventide.operators import users as U
from eventide.operators.quality import topic_load_alerts
from eventide.schemas import EVENT_MESSAGES, QUERY_LOG, TABLES

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, tzinfo=UTC)


def test_quota_breaches_equal_a_plain_loop(spark):
    rng = random.Random(4)
    rows = []
    for i in range(9000):
        at = START + dt.timedelta(milliseconds=rng.choice([rng.randrange(3 * 3_600_000), 1000 * rng.randrange(20)]))
        rows.append((i, at, rng.choice(["analyst_user", "product_user", "admin_user", "report_bot"]), "t", "SELECT", rng.randrange(2000), rng.randrange(4000), rng.randrange(300_000)))
    rng.shuffle(rows)
    limits = {role: dict(zip(("execution_time", "queries", "result_rows", "read_rows"), most)) for role, *most in G.QUOTAS}
    want, used = {}, defaultdict(Decimal)
    queries = defaultdict(list)
    for query, at, user, _, _, ms, result, read in sorted(rows, key=lambda r: (r[1], r[0])):
        role = dict(G.MEMBERS).get(user)
        if role not in limits:
            continue
        hour = at.replace(minute=0, second=0, microsecond=0)
        queries[role, hour].append(query)
        for resource, use in (("execution_time", Decimal(ms) / 1000), ("queries", 1), ("result_rows", result), ("read_rows", read)):
            used[role, hour, resource] += use
            if used[role, hour, resource] > limits[role][resource]:
                want.setdefault((role, hour, resource), (query, at, used[role, hour, resource], len(queries[role, hour])))
    want = {(*k, q, at, use, len(queries[k[:2]]) - n) for k, (q, at, use, n) in want.items()}
    found = G.quota_breaches(spark.createDataFrame(rows, QUERY_LOG), G.members_frame(spark), G.quotas_frame(spark)).collect()
    aware = lambda t: t.astimezone(UTC)
    assert len(want) > 5 and {(r[0], aware(r[1]), r[2], r[3], aware(r[4]), r[5], r[6]) for r in found} == want


def test_topic_alerts_equal_a_plain_count(spark):
    rng = random.Random(5)
    counts = {("a", h): 20 + 10 * (h % 24 > 8) + rng.randrange(3) for h in range(24 * 7 * 5)}
    counts |= {("a", 200): 0, ("a", 500): 400, ("a", 501): 0, ("b", 3): 1, ("b", 90): 9}
    rows = [(t, 0, n, START + dt.timedelta(hours=h, seconds=n), None) for (t, h), size in counts.items() for n in range(size)]
    want = set()
    for topic in "ab":
        hours = [h for (t, h), n in counts.items() if t == topic and n]
        filled = {h: counts.get((topic, h), 0) for h in range(min(hours), max(hours) + 1)}
        for h, n in filled.items():
            alike = [c for other, c in filled.items() if (other - h) % 168 == 0]
            expected = median(alike)
            spread = median(abs(c - expected) for c in alike)
            if abs(n - expected) > 5 * max(spread, 1):
                want.add((topic, START + dt.timedelta(hours=h), n, expected, spread, "burst" if n > expected else "outage"))
    found = {(r[0], r[1].astimezone(UTC), *r[2:]) for r in topic_load_alerts(spark.createDataFrame(rows, EVENT_MESSAGES)).collect()}
    assert found == want
    assert {(h, alert) for t, h, *_, alert in found if t == "a"} == {(START + dt.timedelta(hours=h), a) for h, a in [(200, "outage"), (500, "burst"), (501, "outage")]}


@pytest.mark.parametrize("seed", [1, 2])
def test_a_snapshot_in_chunks_equals_the_whole_feed(spark, odd, seed):
    """Chunks are read at any position between their marks, one of them twice."""
    rng = random.Random(seed)
    changes = spark.read.schema(TABLES["user_changes"]).parquet(f"{odd}/user_changes.parquet").cache()
    least, greatest = changes.agg(F.min("change_seq"), F.max("change_seq")).first()
    begin = rng.randrange(least, greatest)
    read = None
    for i in [0, 1, 2, 3, 1]:
        low, at, _ = sorted(rng.randrange(begin, greatest + 1) for _ in range(3))
        chunk = U.build_dimension_with_deletes(changes.where(F.col("change_seq") <= at)).where(F.pmod("user_id", F.lit(4)) == i).withColumn("low", F.lit(low))
        read = chunk if read is None else read.unionAll(chunk)
    merged = U.merge_snapshot(changes.where(F.col("change_seq") > begin), read)
    assert Counter(merged.collect()) == Counter(U.build_dimension_with_deletes(changes).collect())
