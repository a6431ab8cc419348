"""Traffic jobs over the typed event table: daily activity, sessions, cohorts, estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import audience as A
from eventide.operators import dedup as D
from eventide.operators import traffic as TR
from eventide.operators import users as U
from eventide.plans.common import UTC, Job, monthly
from eventide.sources import sinks as S

INACTIVITY_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=UTC)
EVENT_SORT_KEY = ("event_time", "user_id", "session_id")


def daily_channel_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events, users, sessions and premium per day and channel."""
    return TR.daily_channel_activity(Job(spark, root, "daily_channel_activity").table("user_events"))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Start, end, events, purchases and largest premium of each user session."""
    return TR.session_summary(Job(spark, root, "session_summary").table("user_events"))


def signup_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active users and events per signup-month cohort and activity month."""
    job = Job(spark, root, "signup_cohort_activity")
    return TR.signup_cohort_activity(job.table("user_events"), job.table("user_profiles"))


def inactive_users(spark: SparkSession, root: str, cutoff: dt.datetime = INACTIVITY_CUTOFF, days: int = 30) -> DataFrame:
    """Dimension users without events in the 30 days before the cutoff."""
    job = Job(spark, root, "inactive_users")
    dim = U.build_dimension(job.table("user_changes"))
    return TR.inactive_users(dim, job.table("user_events"), cutoff, days)


def device_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Events and users per device type of the current user row and channel."""
    job = Job(spark, root, "device_channel_mix")
    return TR.device_channel_mix(job.table("user_events"), U.build_dimension(job.table("user_changes")))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Event rows stored more than once, with their number of copies."""
    return TR.duplicate_rows(Job(spark, root, "duplicate_event_report").table("user_events"))


def deduplicate_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the event table with one row per sort key (event time, user, session).

    The deduplicated rows are written to a fresh folder in the table's monthly
    layout, sorted by the key within each month, and the catalog table is
    then pointed at that folder; the previous files are left untouched.
    """
    from eventide.plans.users import swap_table

    job = Job(spark, root, "deduplicate_user_events")
    # One range exchange on the sort key clusters each key for the
    # deduplication and, since the month follows the event time, also lays
    # the rows out for the monthly write.
    ranged = job.table("user_events").repartitionByRange(*EVENT_SORT_KEY)
    deduped = D.one_row_per_key(ranged, list(EVENT_SORT_KEY))
    S.write_monthly(deduped, job.path("user_events/v2"), "event_time", EVENT_SORT_KEY, ranged=True)
    table = swap_table(spark, "user_events_deduplicated", job.path("user_events/v2"), partitioned=True, schema=monthly(deduped.schema))
    return table.drop("month")


def approx_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per day and channel."""
    return TR.approx_daily_unique_users(Job(spark, root, "approx_daily_unique_users").table("user_events"))


def approx_premium_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of quoted premium per channel."""
    from pyspark.sql import functions as F

    quotes = Job(spark, root, "approx_premium_percentiles").table("user_events").where(F.col("premium_amount") > 0)
    return TR.approx_percentiles(
        quotes, ["channel"], "premium_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "quotes"
    )


def purchase_conversion_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions reaching a purchase per day and channel."""
    return TR.purchase_conversion(Job(spark, root, "purchase_conversion_by_channel").table("user_events"))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per day and channel reaching each stage from page view to purchase."""
    return TR.purchase_funnel(Job(spark, root, "purchase_funnel").table("user_events"))


def audience_overlap(spark: SparkSession, root: str, first_day: dt.date = dt.date(2024, 2, 1), last_day: dt.date = dt.date(2024, 2, 29)) -> DataFrame:
    """How many users two channels share in a range of days, from stored daily summaries."""
    job = Job(spark, root, "audience_overlap")
    A.add_summaries(job.table("user_events"), job.path("audiences"))
    return A.audience_overlap(A.read_summaries(spark, job.path("audiences")), first_day, last_day)
