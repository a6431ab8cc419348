"""Event enrichment and per-user activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_days_to_date
from eventide.schemas import DECODED_EVENT_COLUMNS
from eventide.sources.changes import SOURCE_DB, SOURCE_TABLE, UPSERT_OPS, of_table

# What an event of an unknown user (or a null dimension value) carries.
UNKNOWN_CITY = ""
UNKNOWN_SIGNUP = dt.date(1970, 1, 1)


def enrich(events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each event with ``city`` and ``signup_date`` of its current user row.

    A left join keeps exactly one row per event (the dimension has one row per
    user); unknown users and null values get '' and 1970-01-01. The planner
    broadcasts the dimension only when AQE measures it under the broadcast
    threshold at runtime, otherwise it shuffles both sides and splits the
    partition of a hot user across tasks.
    """
    dim = dimension.select("user_id", "city", "signup_date")
    return events.join(dim, "user_id", "left").select(
        *DECODED_EVENT_COLUMNS,
        F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY)).alias("city"),
        F.coalesce(F.col("signup_date"), F.lit(UNKNOWN_SIGNUP)).alias("signup_date"),
    )


# Width of the time slices an as-of timeline is split into, in milliseconds.
AS_OF_SLICE_MS = 60_000


def enrich_as_of(
    events: DataFrame,
    changes: DataFrame,
    time_col: str = "msg_time",
    db: str = SOURCE_DB,
    table: str = SOURCE_TABLE,
    slice_ms: int = AS_OF_SLICE_MS,
) -> DataFrame:
    """Each event with the user row as it stood at ``time_col`` (its arrival).

    At time ``t`` a user's row is the r, c or u change with the greatest
    ``change_seq`` among the user's changes with connector time ``ts_ms <=
    t``; later changes never rewrite an enriched event. Changes without a
    connector time cannot be placed on the timeline and are left out.

    Changes and events go on one timeline per user, split into slices of
    ``slice_ms``. Within a (user, slice) a running maximum of the change rows
    (ordered by time, changes before events at equal times) gives each event
    the best change seen so far in its slice; a per-user window over the
    slice summaries carries in the best change of all earlier slices. No
    event is paired with more than its own row, and a user with a large share
    of the events is spread over many (user, slice) groups.
    """
    change_rows = of_table(changes, db, table).where(
        F.col("op").isin(*UPSERT_OPS) & F.col("after.user_id").isNotNull() & F.col("ts_ms").isNotNull()
    ).select(
        F.col("after.user_id").alias("user_id"),
        F.col("ts_ms").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(
            "change_seq",
            F.col("after.city").alias("city"),
            F.col("after.signup_date").alias("signup_date"),
        ).alias("_row"),
    )
    event_cols = list(DECODED_EVENT_COLUMNS)
    event_rows = events.select(
        "user_id",
        F.unix_millis(F.col(time_col)).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(change_rows.schema["_row"].dataType).alias("_row"),
        F.struct(*event_cols).alias("_event"),
    )
    timeline = change_rows.withColumn("_event", F.lit(None).cast(event_rows.schema["_event"].dataType)).unionByName(
        event_rows
    ).withColumn("_slice", F.expr(f"_t div {int(slice_ms)}"))

    in_slice = (
        Window.partitionBy("user_id", "_slice")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = timeline.withColumn("_best_in", F.max("_row").over(in_slice))
    slices = timeline.groupBy("user_id", "_slice").agg(F.max("_row").alias("_slice_best"))
    earlier = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select("user_id", "_slice", F.max("_slice_best").over(earlier).alias("_carry"))
    best = F.greatest(F.col("_carry"), F.col("_best_in"))
    return (
        timeline.where(F.col("_kind") == 1)
        .join(carry, ["user_id", "_slice"])
        .select(
            *[F.col(f"_event.{c}").alias(c) for c in event_cols],
            F.coalesce(best.getField("city"), F.lit(UNKNOWN_CITY)).alias("city"),
            F.coalesce(epoch_days_to_date(best.getField("signup_date")), F.lit(UNKNOWN_SIGNUP)).alias("signup_date"),
        )
    )


def activity_partials(events: DataFrame) -> DataFrame:
    """Mergeable per-user state of one batch: event rows and the latest event time."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_visits"),
        F.max("event_time").alias("last_visit"),
    )


def merge_activity(states: DataFrame) -> DataFrame:
    """Fold partial states (of any batches) into one state per user."""
    return states.groupBy("user_id").agg(
        F.sum("num_visits").cast("long").alias("num_visits"),
        F.max("last_visit").alias("last_visit"),
    )


def activity_report(states: DataFrame) -> DataFrame:
    """Final per-user activity: total visits and last visit, in ``user_id`` order."""
    merged = merge_activity(states)
    return merged.select(
        "user_id",
        F.col("num_visits").alias("total_visits"),
        "last_visit",
    ).orderBy("user_id")
