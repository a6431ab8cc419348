"""Jobs of the event side: decoding the topic, enrichment, activity and topic monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import events as E
from eventide.operators import quality as Q
from eventide.operators import traffic as TR
from eventide.operators import users as U
from eventide.plans.common import Job, cached
from eventide.schemas import DECODED_EVENT_COLUMNS, EVENT_FIELDS
from eventide.sources import events as EV
from eventide.sources import sinks as S


def enriched_sort():
    """Sort key of the stored enriched event table: event day, channel, user.

    Event time and offset trail the key so the range partitioner can split one
    busy user's day across several files instead of writing it in one task.
    """
    return (
        S.event_day("event_time"),
        F.col("channel"),
        F.col("user_id"),
        F.col("event_time"),
        F.col("kafka_partition"),
        F.col("msg_offset"),
    )


def ingest_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decode the event topic into typed events; rejected messages go to quarantine.

    Reads the topic as a stream (each new file of messages is a micro-batch)
    and writes accepted events and rejects per batch through a checkpointed
    query, so a restart resumes where it stopped without loss or duplicates.
    """
    from eventide.streaming.events import run_ingest

    job = Job(spark, root, "ingest_event_messages")
    run_ingest(spark, root, job.out)
    return job.read("events").select(*DECODED_EVENT_COLUMNS)


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    """Accepted events with city and signup date of their current user row.

    The enriched table is stored clustered by event day, channel and user;
    repeated events stay.
    """
    job = Job(spark, root, "enrich_events")
    events = EV.decode_events(job.table("event_messages"))
    dim = U.build_dimension(job.table("user_changes"))
    with cached(E.enrich(events, dim)) as enriched:
        S.write_clustered(enriched, job.path("enriched_events"), enriched_sort())
    return job.read("enriched_events")


def user_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per user: event rows and latest event time, in ``user_id`` order.

    Decodes and enriches the topic, stores the enriched events, keeps the
    per-user partial state of the load as a mergeable table, and answers from
    the merged states.
    """
    job = Job(spark, root, "user_activity_report")
    events = EV.decode_events(job.table("event_messages"))
    dim = U.build_dimension(job.table("user_changes"))
    with cached(E.enrich(events, dim)) as enriched:
        S.write_clustered(enriched, job.path("enriched_events"), enriched_sort())
        partials = E.activity_partials(enriched).withColumn("batch_id", F.lit(0).cast("long"))
        states = job.store(partials, "activity_state", partition_by=("batch_id",))
    return E.activity_report(states)


def city_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per day and city of the enriched events: events, users and premium."""
    job = Job(spark, root, "city_daily_activity")
    events = EV.decode_events(job.table("event_messages"))
    return TR.city_daily_activity(events, U.build_dimension(job.table("user_changes")))


def enrichment_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day: decoded events whose user is missing from the dimension."""
    job = Job(spark, root, "enrichment_gap_report")
    events = EV.decode_events(job.table("event_messages"))
    return TR.enrichment_gap(events, U.build_dimension(job.table("user_changes")))


def late_event_report(spark: SparkSession, root: str, late_ms: int = 300_000) -> DataFrame:
    """Per arrival hour: late, early and total decoded events and the largest lag."""
    job = Job(spark, root, "late_event_report")
    decoded = EV.decode_events(job.table("event_messages"), keep_msg_time=True)
    return TR.late_events(decoded, late_ms)


def backfill_events_from_replay(spark: SparkSession, root: str) -> DataFrame:
    """Events accepted only on the replay topic, appended once to the event store.

    The event store starts as the accepted events of the main topic; the
    recovered events are appended to it, so a rerun against the store finds
    nothing new.
    """
    job = Job(spark, root, "backfill_events_from_replay")
    messages = job.table("event_messages")
    store = job.store(EV.decode_events(messages).select(*EVENT_FIELDS), "event_store")
    recovered = recover_replayed(EV.decode_events(messages, EV.REPLAY_TOPIC).select(*EVENT_FIELDS), store)
    recovered = job.store(recovered, "recovered")
    recovered.write.mode("append").parquet(job.path("event_store"))
    return recovered


def recover_replayed(replayed: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct replayed events absent from the store (text compared exactly)."""
    key = list(EVENT_FIELDS)
    return replayed.dropDuplicates(key).join(store.select(*key).distinct(), key, "left_anti")


def publish_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Each stored event as one JSON message of string values, written to a topic folder."""
    job = Job(spark, root, "publish_user_events")
    messages = S.as_json_messages(job.table("user_events"))
    S.publish_messages(messages, job.path("user_events_topic"))
    return spark.read.schema("value string").text(job.path("user_events_topic"))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per field of the event topic: unexpected, absent and unconvertible counts."""
    return Q.schema_drift(Job(spark, root, "schema_drift").table("event_messages"))


def message_schema_history(spark: SparkSession, root: str) -> DataFrame:
    """When each field of the event topics, and each kind of value in it, first and last appeared."""
    return Q.schema_history(Job(spark, root, "message_schema_history").table("event_messages"))


def topic_load(spark: SparkSession, root: str) -> DataFrame:
    """Messages, bytes and null values per topic and hour."""
    return Q.topic_load(Job(spark, root, "topic_load").table("event_messages"))


def topic_load_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a topic was far busier or quieter than is usual for that hour of the week."""
    return Q.topic_load_alerts(Job(spark, root, "topic_load_alerts").table("event_messages"))
