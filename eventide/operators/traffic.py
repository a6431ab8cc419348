"""Traffic reports over events: daily activity, sessions, cohorts and estimates.

Every report is one ``groupBy`` with partial aggregation on the map side, so
a hot user or channel is combined before the shuffle. Distinct counts are
exact unless the name says approximate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import utc_date, utc_hour, utc_month, yyyymm

PURCHASE = "purchase"


def _avg(total: str, count: str):
    return (F.col(total).cast("double") / F.col(count).cast("double"))


def city_daily_activity(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per UTC day and city: events, distinct users, total and mean premium.

    Events are reduced to one row per (user, day) before the join with the
    dimension: a user has one city, so distinct users per (day, city) is the
    number of those rows. The join then moves one row per active user and
    day instead of every event, and a busy user is already combined.
    """
    per_user_day = events.groupBy("user_id", utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("_events"),
        F.sum("premium_amount").alias("_premium"),
    )
    dim = dimension.select("user_id", "city")
    return (
        per_user_day.join(dim, "user_id", "left")
        .groupBy("event_date", F.coalesce(F.col("city"), F.lit("")).alias("city"))
        .agg(
            F.sum("_events").cast("long").alias("events"),
            F.count(F.lit(1)).alias("users"),
            F.sum("_premium").cast("long").alias("total_premium"),
        )
        .withColumn("avg_premium", _avg("total_premium", "events"))
    )


def daily_channel_activity(events: DataFrame) -> DataFrame:
    """Per UTC day and channel: events, users, non-empty sessions and premium."""
    return (
        events.groupBy(utc_date("event_time").alias("event_date"), "channel")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("user_id").alias("users"),
            F.countDistinct(F.when(F.col("session_id") != "", F.col("session_id"))).alias("sessions"),
            F.sum("premium_amount").cast("long").alias("total_premium"),
        )
        .withColumn("avg_premium", _avg("total_premium", "events"))
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Per (user, non-empty session): first and last event, events, purchases, top premium."""
    return (
        events.where(F.col("session_id") != "")
        .groupBy("user_id", "session_id")
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type") == PURCHASE).alias("purchases"),
            F.max("premium_amount").alias("max_premium"),
        )
    )


def signup_cohort_activity(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per signup-month cohort and activity month: active users and events.

    Events of unknown users, or of users without a signup date, form the null
    cohort. Events are first counted per (user, activity month), so the join
    with the user table moves one row per active user and month.
    """
    per_user_month = events.groupBy("user_id", utc_month("event_time").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("_events")
    )
    cohorts = users.select("user_id", yyyymm("signup_date").alias("cohort_month"))
    return (
        per_user_month.join(cohorts, "user_id", "left")
        .groupBy("cohort_month", "activity_month")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.sum("_events").cast("long").alias("events"),
        )
    )


def inactive_users(dimension: DataFrame, events: DataFrame, cutoff: dt.datetime, days: int = 30) -> DataFrame:
    """Dimension users with no event in the ``days`` days before ``cutoff``.

    ``last_event_time`` is the user's latest event before the cutoff, or null.
    Events are first reduced to one row per user, so the join is one-to-one.
    """
    start = cutoff - dt.timedelta(days=days)
    per_user = (
        events.where(F.col("event_time") < F.lit(cutoff))
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_event_time"),
            F.max(F.col("event_time") >= F.lit(start)).alias("_active"),
        )
    )
    return (
        dimension.select("user_id")
        .join(per_user, "user_id", "left")
        .where(F.col("_active").isNull() | ~F.col("_active"))
        .select("user_id", "last_event_time")
    )


def device_channel_mix(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per device type of the current user row and channel: events and users.

    Events are counted per (user, channel) before the join, so each user and
    channel crosses the shuffle once whatever its number of events.
    """
    per_user_channel = events.groupBy("user_id", "channel").agg(F.count(F.lit(1)).alias("_events"))
    dim = dimension.select("user_id", "device_type")
    return (
        per_user_channel.join(dim, "user_id", "left")
        .groupBy(F.coalesce(F.col("device_type"), F.lit("")).alias("device_type"), "channel")
        .agg(F.sum("_events").cast("long").alias("events"), F.count(F.lit(1)).alias("users"))
    )


def duplicate_rows(events: DataFrame) -> DataFrame:
    """Each distinct full row that occurs more than once, with its number of copies."""
    cols = events.columns
    return events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def approx_daily_unique_users(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per UTC day and channel.

    A sketch counts exactly up to a few thousand users and then with a relative
    standard error below 1%; sketches merge across partitions.
    """
    sketch = F.hll_sketch_agg("user_id", lg_config_k)
    return events.groupBy(utc_date("event_time").alias("event_date"), "channel").agg(F.hll_sketch_estimate(sketch).alias("approx_users"))


def approx_percentiles(df: DataFrame, keys: list, value: str, percentiles: dict, count_name: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate percentiles of ``value`` per group.

    ``percentile_approx`` returns input values whose rank error is at most
    ``n / accuracy``; the sketch merges across partitions.
    """
    probs = list(percentiles.values())
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, probs, accuracy).alias("_p"),
    )
    return agg.select(
        *keys,
        count_name,
        *[F.col("_p")[i].cast("long").alias(name) for i, name in enumerate(percentiles)],
    )


def purchase_conversion(events: DataFrame) -> DataFrame:
    """Per UTC day and channel: sessions present, those reaching a purchase, and the rate.

    A session is reduced to one row per (day, channel, user, session) first.
    """
    per_session = (
        events.where(F.col("session_id") != "")
        .groupBy(utc_date("event_time").alias("event_date"), "channel", "user_id", "session_id")
        .agg(F.max(F.col("event_type") == PURCHASE).alias("_bought"))
    )
    return (
        per_session.groupBy("event_date", "channel")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("_bought").alias("purchasing_sessions"),
        )
        .withColumn("conversion_rate", _avg("purchasing_sessions", "sessions"))
    )


def enrichment_gap(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per UTC day: events, events of users missing from the dimension, and their share.

    Events are counted per (user, day) before the lookup in the dimension.
    """
    per_user_day = events.groupBy("user_id", utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("_events")
    )
    known = dimension.select("user_id", F.lit(True).alias("_known"))
    return (
        per_user_day.join(known, "user_id", "left")
        .groupBy("event_date")
        .agg(
            F.sum("_events").cast("long").alias("events"),
            F.sum(F.when(F.col("_known").isNull(), F.col("_events")).otherwise(0)).cast("long").alias("unknown_user_events"),
        )
        .withColumn("unknown_share", _avg("unknown_user_events", "events"))
    )


def late_events(decoded: DataFrame, late_ms: int = 300_000) -> DataFrame:
    """Per UTC hour of arrival: messages, late ones, the largest lag and early ones.

    Only events whose message carried an event time take part.
    """
    lag = F.unix_millis("msg_time") - F.unix_millis("event_time")
    return (
        decoded.where(F.col("has_event_time"))
        .select(utc_hour("msg_time").alias("hour_start"), lag.alias("lag_ms"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag_ms") > late_ms).alias("late_messages"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.count_if(F.col("lag_ms") < 0).alias("early_messages"),
        )
    )


# Stages of the purchase funnel, in order.
FUNNEL_STAGES = ("page_view", "quote", "compare", "checkout", "purchase")


def purchase_funnel(events: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Per UTC day and channel: sessions, and sessions reaching each funnel stage.

    A session is (user, non-empty session id) within one day and channel;
    it reaches a stage when it holds an event of exactly that type. Sessions
    are first reduced to one row of stage flags, so the second aggregation
    counts flags rather than events.
    """
    flags = [F.max(F.col("event_type") == s).alias(f"_{s}") for s in stages]
    per_session = (
        events.where(F.col("session_id") != "")
        .groupBy(utc_date("event_time").alias("event_date"), "channel", "user_id", "session_id")
        .agg(*flags)
    )
    return per_session.groupBy("event_date", "channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.count_if(f"_{s}").alias(f"{s}_sessions") for s in stages],
    )
