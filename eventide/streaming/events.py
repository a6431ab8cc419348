"""Streaming jobs over the event topic: ingest, activity and as-of enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import events as E
from eventide.sources import events as EV
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.common import run_available, write_batch


def run_ingest(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> None:
    """Decode the event topic as a stream into ``out/events`` and ``out/rejects``.

    Each micro-batch parses its messages once (cached for the two writes) and
    writes accepted events and rejected messages with their reason.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = EV.parse_messages(EV.spread(batch.where(F.col("topic") == EV.EVENT_TOPIC))).persist()
        try:
            accepted = parsed.where(F.col("reason").isNull()).select(*EV.DECODED_EVENT_COLUMNS)
            write_batch(accepted, f"{out}/events", batch_id)
            rejected = parsed.where(F.col("reason").isNotNull()).select(*EV.REJECT_COLUMNS)
            write_batch(rejected, f"{out}/rejects", batch_id)
        finally:
            parsed.unpersist()

    stream = stream_table(spark, root, "event_messages", max_files_per_trigger) if source is None else source
    run_available(stream, handle, f"{out}/_checkpoints/ingest")


def run_user_activity(spark: SparkSession, root: str, dimension_path: str, out: str, max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> None:
    """Enrich each micro-batch of the topic and store its per-user partial state.

    The dimension is re-read in every batch so it reflects the latest load.
    Partial states are stored per batch id; readers fold them with
    ``merge_activity``, which gives the same totals for any batch split, and a
    replayed batch replaces its own state instead of adding to the totals.
    No watermark: events of any age count.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = EV.decode_events(batch).persist()
        # only this batch's users are looked up in the dimension
        dim = spark.read.parquet(dimension_path).join(events.select("user_id").distinct(), "user_id", "left_semi")
        enriched = E.enrich(events, dim).persist()
        try:
            write_batch(enriched, f"{out}/enriched_events", batch_id)
            write_batch(E.activity_partials(enriched), f"{out}/activity_state", batch_id)
        finally:
            enriched.unpersist()
            events.unpersist()

    stream = stream_table(spark, root, "event_messages", max_files_per_trigger) if source is None else source
    run_available(stream, handle, f"{out}/_checkpoints/activity")


def run_as_of_enrichment(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> None:
    """Enrich each micro-batch with the user rows as they stood at arrival.

    The change feed is read afresh in every batch; each event gets the state
    of its user at its message's broker time, so later changes never rewrite
    an event already enriched. The batch's decoded events are cached because
    the as-of timeline reads them twice (rows and slice summaries).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = EV.decode_events(batch, keep_msg_time=True).persist()
        try:
            # the answer is per user, so only this batch's users' changes matter
            users = events.select("user_id").distinct()
            changes = read_table(spark, root, "user_changes")
            changes = changes.join(users, changes["after.user_id"] == users["user_id"], "left_semi")
            write_batch(E.enrich_as_of(events, changes), f"{out}/enriched_events", batch_id)
        finally:
            events.unpersist()

    stream = stream_table(spark, root, "event_messages", max_files_per_trigger) if source is None else source
    run_available(stream, handle, f"{out}/_checkpoints/as_of")
