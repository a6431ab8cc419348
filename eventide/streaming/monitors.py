"""Streaming load monitors.

Each micro-batch stores what it adds to every hour, and reading folds the
stored parts. Hours therefore never close: a message counts however late it
arrives, and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_hour
from eventide.sources import events as EV
from eventide.sources.tables import stream_table
from eventide.streaming.common import run_available, write_batch


def _run_parts(stream: DataFrame, parts, out: str, name: str) -> None:
    """Store ``parts(batch)`` of every micro-batch below ``out``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(parts(batch), f"{out}/{name}_updates", batch_id)

    run_available(stream, handle, f"{out}/_checkpoints/{name}")


def run_topic_load(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Keep messages, bytes and null values per topic and hour as the topic streams in."""

    def parts(batch: DataFrame) -> DataFrame:
        return batch.groupBy("topic", utc_hour("msg_time").alias("hour_start")).agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
        )

    _run_parts(stream_table(spark, root, "event_messages", max_files_per_trigger), parts, out, "topic_load")


def current_topic_load(updates: DataFrame) -> DataFrame:
    """Topic load over all stored parts."""
    return updates.groupBy("topic", "hour_start").agg(*[F.sum(c).alias(c) for c in ("messages", "bytes", "null_values")])


def run_capture_delay(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the distinct captured changes with their delays as the change feed streams in.

    Tombstones (no source) are skipped. A message can be redelivered in any
    later batch, so hours are counted from the changes themselves when read.
    """

    def parts(batch: DataFrame) -> DataFrame:
        return (
            batch.where(F.col("source").isNotNull())
            .select(
                "change_seq",
                F.timestamp_millis(F.col("source.ts_ms")).alias("commit_time"),
                (F.col("ts_ms") - F.col("source.ts_ms")).alias("delay_ms"),
            )
            .dropDuplicates(["change_seq"])
        )

    _run_parts(stream_table(spark, root, "user_changes", max_files_per_trigger), parts, out, "capture_delay")


def current_capture_delay(updates: DataFrame, limit_ms: int = 60_000) -> DataFrame:
    """Changes, mean and largest delay, and changes over ``limit_ms``, per hour of source commit."""
    changes = updates.dropDuplicates(["change_seq"])
    return changes.groupBy(utc_hour("commit_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.avg("delay_ms").alias("mean_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.count_if(F.col("delay_ms") > limit_ms).alias("over_limit"),
    )


def run_late_events(spark: SparkSession, root: str, out: str, late_ms: int = 300_000, max_files_per_trigger: int | None = None) -> None:
    """Keep late and early decoded events per hour of arrival as the topic streams in.

    Messages are decoded with the same rules as the ingest job; only those that
    carried an event time count.
    """

    def parts(batch: DataFrame) -> DataFrame:
        decoded = EV.parse_messages(batch.where(F.col("topic") == EV.EVENT_TOPIC))
        timed = decoded.where(F.col("reason").isNull() & F.col("has_event_time"))
        lag = (F.unix_millis("msg_time") - F.unix_millis("event_time")).alias("lag_ms")
        return timed.select(utc_hour("msg_time").alias("hour_start"), lag).groupBy("hour_start").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag_ms") > late_ms).alias("late_messages"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.count_if(F.col("lag_ms") < 0).alias("early_messages"),
        )

    _run_parts(stream_table(spark, root, "event_messages", max_files_per_trigger), parts, out, "late_event")


def current_late_events(updates: DataFrame) -> DataFrame:
    """The late-event report over all stored parts."""
    return updates.groupBy("hour_start").agg(
        F.sum("messages").alias("messages"),
        F.sum("late_messages").alias("late_messages"),
        F.max("max_lag_ms").alias("max_lag_ms"),
        F.sum("early_messages").alias("early_messages"),
    )
