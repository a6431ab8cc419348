"""Audience overlap from stored summaries against exact sets. All rows here are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventide.operators.audience import add_summaries, audience_overlap, read_summaries
from eventide.plans.common import Job
from eventide.schemas import TABLES

UTC = dt.timezone.utc


def exact(rows, first, last):
    users = {}
    for at, user, channel in rows:
        if first <= at.date() <= last:
            users.setdefault(channel, set()).add(user)
    return {(a, b): (len(users[a]), len(users[a] & users[b]), len(users[a] - users[b])) for a in users for b in users if a != b}


def found(df):
    return {(r[0], r[1]): tuple(r)[2:] for r in df.collect()}


def test_days_are_added_and_small_sets_are_exact(spark, odd):
    path = Job(spark, odd, "test_audience").path("audiences")
    rng = random.Random(1)
    rows = [(dt.datetime(2024, 3, rng.randrange(1, 8), 23, 59, tzinfo=UTC), rng.randrange(60), rng.choice(["", "web", "Web", "app"])) for _ in range(500)]
    frame = lambda part: spark.createDataFrame([(t, u, "s", "quote", c, 0) for t, u, c in part], TABLES["user_events"])
    early = [r for r in rows if r[0].day < 5]
    add_summaries(frame(early), path)
    day = lambda n: dt.date(2024, 3, n)
    assert found(audience_overlap(read_summaries(spark, path), day(1), day(7))) == exact(early, day(1), day(7))
    add_summaries(frame([r for r in rows if r[0].day >= 5] + early[:50]), path)
    for first, last in [(1, 7), (4, 5), (6, 6), (8, 9)]:
        assert found(audience_overlap(read_summaries(spark, path), day(first), day(last))) == exact(rows, day(first), day(last))


def test_large_sets_stay_within_the_error(spark, odd):
    path = Job(spark, odd, "test_audience").path("audiences")
    users = spark.range(300_000).select(F.col("id").alias("user_id"), F.explode(F.expr("filter(array('web', 'app', 'few'), (c, i) -> (i = 0 AND id < 200000) OR (i = 1 AND id >= 150000) OR (i = 2 AND id % 1000 = 0))")).alias("channel"))
    add_summaries(users.withColumn("event_time", F.timestamp_seconds(F.lit(1_710_000_000) + F.col("user_id") % 200_000)), path)
    got = found(audience_overlap(read_summaries(spark, path), dt.date(2024, 3, 1), dt.date(2024, 3, 31)))
    want = {("web", "app"): (200_000, 50_000, 150_000), ("app", "web"): (150_000, 50_000, 100_000), ("few", "web"): (300, 200, 100), ("web", "few"): (200_000, 200, 199_800), ("few", "app"): (300, 150, 150), ("app", "few"): (150_000, 150, 149_850)}
    assert got.keys() == want.keys()
    for pair, counts in want.items():
        together = counts[2] + want[pair[::-1]][0]
        assert all(abs(g - w) <= 0.05 * together for g, w in zip(got[pair], counts)), pair
