"""Results do not depend on the session time zone: every day, hour and month is UTC."""

from __future__ import annotations

import pytest

from eventide.plans import events, purchases, traffic
from eventide.plans.reference_sql import reference_sql

from .compare import assert_same

JOBS = {
    "city_daily_activity": events.city_daily_activity,
    "late_event_report": events.late_event_report,
    "publish_user_events": events.publish_user_events,
    "channel_revenue": purchases.channel_revenue,
    "scan_purchases": purchases.scan_purchases,
    "write_part2_tables_monthly": purchases.write_part2_tables_monthly,
    "inactive_users": traffic.inactive_users,
    "daily_channel_activity": traffic.daily_channel_activity,
}


@pytest.fixture(scope="module")
def new_york(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_answer_in_another_session_time_zone(new_york, odd, name):
    assert new_york.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert assert_same(JOBS[name](new_york, odd), odd, reference_sql()[name]) > 0
