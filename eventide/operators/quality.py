"""Data-quality checks: capture delay, missing events, schema drift and load monitors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import is_json_object, json_field_kinds, parse_event_time, parse_int64
from eventide.functions.time import utc_date, utc_hour, utc_text
from eventide.operators.users import compare
from eventide.sources.changes import distinct_deliveries, image_key
from eventide.sources.events import EVENT_TOPIC, REPLAY_TOPIC, decode_events, parse_messages, spread

EVENT_KEY = ("event_time", "user_id", "session_id", "channel", "premium_amount")


def _captured(changes: DataFrame) -> DataFrame:
    """Captured changes (tombstones have no source), one row per ``change_seq``."""
    return distinct_deliveries(changes.where(F.col("source").isNotNull()))


def _delay_ms():
    return F.col("ts_ms") - F.col("source.ts_ms")


def capture_delay(changes: DataFrame, limit_ms: int = 60_000) -> DataFrame:
    """Per UTC hour of source commit: changes, mean and max delay, and those over the limit."""
    return (
        _captured(changes)
        .select(utc_hour(F.timestamp_millis(F.col("source.ts_ms"))).alias("hour_start"), _delay_ms().alias("d"))
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.avg("d").alias("mean_delay_ms"),
            F.max("d").alias("max_delay_ms"),
            F.count_if(F.col("d") > limit_ms).alias("over_limit"),
        )
    )


def capture_delay_percentiles(changes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of source commit: changes and approximate p50, p95, p99 of the delay."""
    agg = (
        _captured(changes)
        .select(utc_date(F.timestamp_millis(F.col("source.ts_ms"))).alias("change_date"), _delay_ms().alias("d"))
        .groupBy("change_date")
        .agg(F.count(F.lit(1)).alias("changes"), F.percentile_approx("d", [0.5, 0.95, 0.99], accuracy).alias("_p"))
    )
    return agg.select("change_date", "changes", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def change_feed_summary(changes: DataFrame) -> DataFrame:
    """Per UTC day of connector time, database, table and operation: changes and users.

    Tombstones (no operation) are left out; a change whose source block was
    lost still counts, under a null database and table.
    """
    return (
        distinct_deliveries(changes.where(F.col("op").isNotNull()))
        .groupBy(
            utc_date(F.timestamp_millis("ts_ms")).alias("change_date"),
            F.col("source.db").alias("db"),
            F.col("source.table").alias("table_name"),
            "op",
        )
        .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct(image_key()).alias("users"))
    )


def missing_events(sent: DataFrame, stored: DataFrame, key=EVENT_KEY) -> DataFrame:
    """Events sent more often than stored, as multisets: ``missing_copies = n - m``.

    Both sides are counted per event first, so the join is one-to-one per
    distinct event whatever the number of repeats.
    """
    n = sent.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    m = stored.groupBy(*key).agg(F.count(F.lit(1)).alias("_m"))
    joined = n.join(m, [n[k].eqNullSafe(m[k]) for k in key], "left").select(
        *[n[k] for k in key], (F.col("_n") - F.coalesce(F.col("_m"), F.lit(0))).alias("missing_copies")
    )
    return joined.where(F.col("missing_copies") > 0)


# Declared fields of the event topic and how each converts.
DRIFT_FIELDS = {
    "event_time": parse_event_time,
    "user_id": parse_int64,
    "session_id": None,
    "channel": None,
    "premium_amount": parse_int64,
}


def schema_drift(messages: DataFrame, topic: str = EVENT_TOPIC) -> DataFrame:
    """Per field: messages where it is unexpected, absent, or present but not convertible.

    Field names come from ``json_object_keys`` of each message, so every
    top-level name seen is reported; only messages that are JSON objects count.
    Each message is parsed once (``json_tuple`` for the expected fields) and
    turned into one check row per expected field plus one per unexpected
    name, which a single aggregation counts.
    """
    expected = list(DRIFT_FIELDS)
    raw_names = [f"_raw_{f}" for f in expected]
    msgs = spread(messages.where(F.col("topic") == topic)).select(
        F.when(is_json_object(F.col("value")), F.json_object_keys("value")).alias("_keys"),
        F.json_tuple("value", *expected).alias(*raw_names),
    ).where(F.col("_keys").isNotNull())
    checks = []
    for name, convert in DRIFT_FIELDS.items():
        present = F.array_contains("_keys", name)
        text = F.col(f"_raw_{name}")
        bad = F.lit(False) if convert is None else (present & text.isNotNull() & (text != "") & convert(text).isNull())
        checks.append(
            F.struct(
                F.lit(name).alias("field"),
                F.lit(False).alias("unexpected"),
                (~present).alias("absent"),
                bad.alias("uncastable"),
            )
        )
    extra = F.array_distinct(F.array_except("_keys", F.array(*[F.lit(f) for f in expected])))
    extra_checks = F.transform(
        extra,
        lambda k: F.struct(
            k.alias("field"), F.lit(True).alias("unexpected"), F.lit(False).alias("absent"), F.lit(False).alias("uncastable")
        ),
    )
    rows = msgs.select(F.explode(F.concat(F.array(*checks), extra_checks)).alias("r"))
    # a topic without messages still has a row for each expected field
    none = messages.sparkSession.createDataFrame([((name, False, False, False),) for name in expected], rows.schema)
    rows = rows.unionAll(none)
    return rows.groupBy(F.col("r.field").alias("field")).agg(
        F.count_if("r.unexpected").alias("unexpected"),
        F.count_if("r.absent").alias("absent"),
        F.count_if("r.uncastable").alias("uncastable"),
    )


def schema_history(messages: DataFrame) -> DataFrame:
    """Per topic, field and kind of value: first and last broker time, and the number of messages.

    A new field, or one whose values change kind, shows as a row whose
    ``first_time`` dates the change. Messages that aren't JSON objects are left out.
    """
    objects = spread(messages).where(is_json_object(F.col("value")))
    fields = objects.select("topic", "msg_time", F.explode(json_field_kinds(F.col("value"))).alias("f"))
    return fields.groupBy("topic", F.col("f.field").alias("field"), F.col("f.kind").alias("kind")).agg(
        F.min("msg_time").alias("first_time"), F.max("msg_time").alias("last_time"), F.count("*").alias("messages")
    )


def topic_load(messages: DataFrame) -> DataFrame:
    """Per topic and UTC hour of broker time: messages, UTF-8 bytes and null values."""
    return messages.groupBy("topic", utc_hour("msg_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def topic_load_alerts(messages: DataFrame, factor: float = 5.0) -> DataFrame:
    """Hours in which a topic carried far more or far fewer messages than is usual for that hour of the week.

    ``expected`` is the median count of the topic's hours at the same place in
    the week, ``spread`` the median distance from it; both hold even if a few
    hours are extreme. Silent hours between the first and the last message count as
    zero. An alert is raised beyond ``factor`` times the spread, or times one message.
    """
    counted = messages.groupBy("topic", F.floor(F.unix_seconds("msg_time") / 3600).alias("hour")).agg(F.count("*").alias("messages"))
    every = counted.groupBy("topic").agg(F.explode(F.sequence(F.min("hour"), F.max("hour"))).alias("hour"))
    hours = every.join(counted, ["topic", "hour"], "left").select(
        "topic", "hour", (F.col("hour") % (7 * 24)).alias("of_week"), F.coalesce("messages", F.lit(0)).alias("messages")
    )
    by = ["topic", "of_week"]
    usual = hours.join(hours.groupBy(*by).agg(F.median("messages").alias("expected")), by)
    distance = F.abs(F.col("messages") - F.col("expected"))
    usual = usual.join(usual.groupBy(*by).agg(F.median(distance).alias("spread")), by)
    return usual.where(distance > factor * F.greatest("spread", F.lit(1.0))).select(
        "topic",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        "messages",
        "expected",
        "spread",
        F.when(F.col("messages") > F.col("expected"), "burst").otherwise("outage").alias("alert"),
    )


def query_load(query_log: DataFrame, slow_ms: int = 10_000) -> DataFrame:
    """Per user and table: queries, total and max duration, rows read, slow queries."""
    return query_log.groupBy("user_name", "table_name").agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum("duration_ms").cast("long").alias("total_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
        F.sum("read_rows").cast("long").alias("total_read_rows"),
        F.count_if(F.col("duration_ms") > slow_ms).alias("slow_queries"),
    )


def _checked(rows: DataFrame, name: str, day: Column, key: Column, failed: Column) -> DataFrame:
    """Number of rows per day that passed the check (``key`` null), and of each key that failed it."""
    failing = F.when(F.coalesce(failed, F.lit(False)), key.cast("string"))
    return rows.groupBy(F.lit(name).alias("check_name"), day.alias("day"), failing.alias("key")).agg(F.count("*").alias("n"))


def check_all(source: DataFrame, dimension: DataFrame, changes: DataFrame, messages: DataFrame, limit_ms: int = 60_000) -> DataFrame:
    """All checks in one table: what failed with its ``key``, and per check and day the number that passed.

    - sync: users whose dimension row differs from the source; they have no day
    - delay: changes captured later than ``limit_ms``, by the time of the change
    - missing_events: events that only the replay topic brought
    - schema_drift: messages that are rejected, or have a field too many or too few
    - load: hours without a message between the first and the last one
    """
    users = compare(source, dimension)
    delays = _captured(changes).where(_delay_ms().isNotNull())
    topics = messages.where(F.col("topic").isin(EVENT_TOPIC, REPLAY_TOPIC))
    events = decode_events(topics, None, keep_msg_time=True).groupBy(*EVENT_KEY).agg(F.bool_or(F.col("topic") == EVENT_TOPIC).alias("sent"))
    main = messages.where(F.col("topic") == EVENT_TOPIC)
    names = F.array_sort(F.array_distinct(F.json_object_keys("value")))
    drifts = F.col("reason").isNotNull() | (names != F.array(*[F.lit(f) for f in sorted(DRIFT_FIELDS)]))
    filled = main.select(utc_hour("msg_time").alias("hour")).distinct()
    every = filled.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null")
    hours = every.select(F.explode(F.expr("sequence(a, b, interval 1 hour)")).alias("hour")).join(filled.withColumn("filled", F.lit(True)), "hour", "left")
    checks = [
        _checked(users, "sync", F.lit(None).cast("date"), F.col("user_id"), F.col("status").isNotNull()),
        _checked(delays, "delay", utc_date(F.timestamp_millis("source.ts_ms")), F.col("change_seq"), _delay_ms() > limit_ms),
        _checked(events, "missing_events", utc_date("event_time"), F.to_json(F.struct(*EVENT_KEY)), ~F.col("sent")),
        _checked(parse_messages(spread(main)), "schema_drift", utc_date("msg_time"), F.concat_ws(":", "kafka_partition", "msg_offset"), drifts),
        _checked(hours, "load", utc_date("hour"), utc_text("hour"), F.col("filled").isNull()),
    ]
    return reduce(DataFrame.unionAll, checks)


def quality_report(checked: DataFrame) -> DataFrame:
    """Per check and day, how many were checked and how many failed; ``checked`` comes from ``check_all``."""
    return checked.groupBy("check_name", "day").agg(
        F.sum("n").alias("checked"), F.coalesce(F.sum(F.when(F.col("key").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("failed")
    )
