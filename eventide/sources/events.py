"""Decoding the JSON event topic into typed events.

Producers send every value as a JSON string, so the decoder reads all fields
as text and converts them itself: a typed ``from_json`` would silently turn a
quoted number into null. Absent fields take defaults; a present field that
does not convert rejects the whole message, which goes to a reject output with
its offsets and the reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.parsing import is_json_object, parse_event_time, parse_int64
from eventide.schemas import DECODED_EVENT_COLUMNS, EVENT_FIELDS

EVENT_TOPIC = "user_events"
REPLAY_TOPIC = "user_events_replay"

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

REJECT_COLUMNS = ("topic", "kafka_partition", "msg_offset", "msg_time", "value", "reason")

# Declared message schema: the expected fields, each read as text and
# converted by the decoder (JSON strings and numbers alike).
MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS])


def _given(raw: Column) -> Column:
    """True when a field is present with a non-empty value."""
    return raw.isNotNull() & (raw != "")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer partitions than cores.

    Decoding JSON costs far more per row than moving the raw text, so a few
    large files (one Parquet row group each) are spread before parsing; an
    input that already has enough partitions is left as it is.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except NotImplementedError:
        # sessions without RDD access (Spark Connect) keep the scan's partitioning
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed fields of each message and a ``reason`` (null when accepted).

    Output keeps the message columns and adds ``event_time``, ``user_id``,
    ``session_id``, ``channel``, ``premium_amount``, ``has_event_time`` and
    ``reason``. A field that is absent, JSON null, or an empty string for a
    number or time takes its default: '' for text, 0 for numbers and the epoch
    for time.

    ``json_tuple`` reads all expected fields in one pass over the text (a
    string value as its text, a number or nested value as its JSON text), and
    ``is_json_object`` tells a JSON object from anything else. Because
    ``json_tuple`` is a generator, the filter on ``reason`` stays above it and
    the text is parsed once per message.
    """
    fields = MESSAGE_SCHEMA.fieldNames()
    raw = messages.select(
        *messages.columns,
        is_json_object(F.col("value")).alias("_is_object"),
        F.json_tuple(F.col("value"), *fields).alias(*[f"_raw_{f}" for f in fields]),
    )
    t_raw, u_raw, p_raw = F.col("_raw_event_time"), F.col("_raw_user_id"), F.col("_raw_premium_amount")
    # converted in a step of their own, as both the values and the reason need them
    raw = raw.select("*", parse_event_time(t_raw).alias("_time"), parse_int64(u_raw).alias("_user"), parse_int64(p_raw).alias("_premium"))
    t_val, u_val, p_val = F.col("_time"), F.col("_user"), F.col("_premium")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null value"))
        .when(~F.col("_is_object"), F.lit("not a JSON object"))
        .when(_given(t_raw) & t_val.isNull(), F.lit("bad event_time"))
        .when(_given(u_raw) & u_val.isNull(), F.lit("bad user_id"))
        .when(_given(p_raw) & p_val.isNull(), F.lit("bad premium_amount"))
    )
    return raw.select(
        *messages.columns,
        F.coalesce(t_val, F.lit(EPOCH)).alias("event_time"),
        F.coalesce(u_val, F.lit(0).cast("long")).alias("user_id"),
        F.coalesce(F.col("_raw_session_id"), F.lit("")).alias("session_id"),
        F.coalesce(F.col("_raw_channel"), F.lit("")).alias("channel"),
        F.coalesce(p_val, F.lit(0).cast("long")).alias("premium_amount"),
        _given(t_raw).alias("has_event_time"),
        reason.alias("reason"),
    )


def decode_events(messages: DataFrame, topic: str | None = EVENT_TOPIC, keep_msg_time: bool = False) -> DataFrame:
    """Accepted events of ``topic`` (every topic when None), one row per message.

    Retries keep their own rows, since each sits at its own offset.
    """
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    parsed = parse_messages(spread(messages)).where(F.col("reason").isNull())
    extra = ["topic", "msg_time", "has_event_time"] if keep_msg_time else []
    return parsed.select(*DECODED_EVENT_COLUMNS, *extra)


def rejected_messages(messages: DataFrame, topic: str | None = EVENT_TOPIC) -> DataFrame:
    """Messages that did not decode, with their offsets and the reason."""
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    return parse_messages(spread(messages)).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
