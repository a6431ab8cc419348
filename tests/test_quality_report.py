"""The joint quality report against the single checks and plain counts."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from eventide.plans import events, quality, users
from eventide.plans.common import Job
from eventide.sources.events import rejected_messages

FIELDS = {"event_time", "user_id", "session_id", "channel", "premium_amount"}
UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_report_agrees_with_the_single_checks(spark, request, folder):
    root = request.getfixturevalue(folder)
    report = {(r[0], r[1]): (r[2], r[3]) for r in quality.daily_quality_report(spark, root).collect()}
    total = lambda name, i: sum(v[i] for (check, _), v in report.items() if check == name)
    assert report["sync", None][1] == total("sync", 1) == users.reconcile_users(spark, root).count()
    assert total("missing_events", 1) == events.backfill_events_from_replay(spark, root).count()
    assert total("delay", 1) == sum(r["over_limit"] for r in quality.capture_delay(spark, root).collect())

    job = Job(spark, root, "test_quality_report")
    messages = job.table("event_messages").where("topic = 'user_events'").collect()
    rejected = {(r["kafka_partition"], r["msg_offset"]) for r in rejected_messages(job.table("event_messages")).collect()}
    want, hours = defaultdict(lambda: [0, 0]), set()
    for m in messages:
        at = m["msg_time"].astimezone(UTC)
        hours.add(at.replace(minute=0, second=0, microsecond=0))
        bad = (m["kafka_partition"], m["msg_offset"]) in rejected or set(json.loads(m["value"])) != FIELDS
        want["schema_drift", at.date()][0] += 1
        want["schema_drift", at.date()][1] += bad
    hour = min(hours)
    while hour <= max(hours):
        want["load", hour.date()][0] += 1
        want["load", hour.date()][1] += hour not in hours
        hour += dt.timedelta(hours=1)
    assert {k: v for k, v in report.items() if k[0] in ("schema_drift", "load")} == {k: tuple(v) for k, v in want.items()}
