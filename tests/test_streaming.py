"""Streams equal their batch jobs, also across restarts and replayed micro-batches."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators import events as E
from eventide.operators import purchases as P
from eventide.operators import rollups as R
from eventide.operators.users import build_dimension
from eventide.plans.common import DEFAULT_RUN_TIME
from eventide.schemas import PRODUCTS, PURCHASE_COLUMNS
from eventide.sources import events as EV
from eventide.sources.tables import read_table
from eventide.streaming import events as SE
from eventide.streaming import purchases as SP
from eventide.streaming import users as SU


def _split_table(spark, src_root, dst_root, name, column, bounds, newest_first=False):
    """Copy table ``name`` as one file per range of ``column`` (one micro-batch each)."""
    df = read_table(spark, src_root, name)
    edges = [None, *bounds, None]
    ranges = list(zip(edges, edges[1:]))
    for lo, hi in reversed(ranges) if newest_first else ranges:
        part = df
        if lo is not None:
            part = part.where(F.col(column) >= lo)
        if hi is not None:
            part = part.where(F.col(column) < hi)
        part.coalesce(1).write.mode("append").parquet(f"{dst_root}/{name}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _drop_last_commit(checkpoint):
    """Forget the last committed batch so a restart runs it again (a replay)."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_dimension_stream_equals_batch_after_restart_and_replay(spark, sf001, work):
    root = f"{work}/in"
    _split_table(spark, sf001, root, "user_changes", "change_seq", [120, 240])
    out = f"{work}/out"
    SU.run_user_dimension(spark, root, out, max_files_per_trigger=1)
    first = _rows(SU.current_dimension(spark.read.parquet(f"{out}/dim_users_log")))
    # a new file lands and the job restarts from its checkpoint
    extra = read_table(spark, sf001, "user_changes").where(F.col("change_seq") % 7 == 0)
    extra.coalesce(1).write.mode("append").parquet(f"{root}/user_changes.parquet")
    SU.run_user_dimension(spark, root, out, max_files_per_trigger=1)
    after_restart = _rows(SU.current_dimension(spark.read.parquet(f"{out}/dim_users_log")))
    _drop_last_commit(f"{out}/_checkpoints/dim_users")
    SU.run_user_dimension(spark, root, out, max_files_per_trigger=1)
    after_replay = _rows(SU.current_dimension(spark.read.parquet(f"{out}/dim_users_log")))
    expected = _rows(build_dimension(read_table(spark, sf001, "user_changes")))
    compacted = SU.compact_dimension(spark, f"{out}/dim_users_log", f"{work}/dim_compact")
    assert _rows(SU.current_dimension(compacted)) == expected
    assert first == expected
    assert after_restart == expected
    assert after_replay == expected
    assert len(os.listdir(f"{out}/dim_users_log")) >= 4


def test_activity_stream_equals_batch_and_replay_keeps_totals(spark, sf001, work):
    root = f"{work}/in"
    _split_table(spark, sf001, root, "event_messages", "msg_offset", [50, 100])
    read_table(spark, sf001, "user_changes").write.parquet(f"{root}/user_changes.parquet")
    dim_path = f"{work}/dim"
    build_dimension(read_table(spark, root, "user_changes")).write.parquet(dim_path)
    out = f"{work}/out"
    SE.run_user_activity(spark, root, dim_path, out, max_files_per_trigger=1)
    states = spark.read.parquet(f"{out}/activity_state")
    assert states.select("batch_id").distinct().count() == 3
    streamed = _rows(E.activity_report(states))
    _drop_last_commit(f"{out}/_checkpoints/activity")
    SE.run_user_activity(spark, root, dim_path, out, max_files_per_trigger=1)
    replayed = _rows(E.activity_report(spark.read.parquet(f"{out}/activity_state")))
    batch = _rows(E.activity_report(E.activity_partials(EV.decode_events(read_table(spark, sf001, "event_messages")))))
    assert streamed == batch
    assert replayed == batch


def test_ingest_stream_matches_decoder(spark, sf001, work):
    root = f"{work}/in"
    _split_table(spark, sf001, root, "event_messages", "msg_offset", [60])
    SE.run_ingest(spark, root, f"{work}/out", max_files_per_trigger=1)
    got = _rows(spark.read.parquet(f"{work}/out/events").drop("batch_id"))
    assert got == _rows(EV.decode_events(read_table(spark, sf001, "event_messages")))
    rejects = spark.read.parquet(f"{work}/out/rejects")
    assert rejects.count() == EV.rejected_messages(read_table(spark, sf001, "event_messages")).count()


def test_purchase_stream_equals_batch_and_rollups_follow(spark, sf001, work):
    root = f"{work}/in"
    _split_table(spark, sf001, root, "user_events", "event_time", ["2024-02-01", "2024-03-01"])
    for name in [f"{p}_order" for p in PRODUCTS] + ["financial_order"]:
        read_table(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    out = f"{work}/out"
    SP.run_purchases(spark, root, out, max_files_per_trigger=1)
    _drop_last_commit(f"{out}/_checkpoints/purchases")
    SP.run_purchases(spark, root, out, max_files_per_trigger=1)
    streamed = spark.read.parquet(f"{out}/purchases").select(*PURCHASE_COLUMNS).drop("created_at")
    orders = {p: read_table(spark, sf001, f"{p}_order") for p in PRODUCTS}
    batch = P.denormalize(read_table(spark, sf001, "user_events"), orders, read_table(spark, sf001, "financial_order"), DEFAULT_RUN_TIME)
    assert _rows(streamed) == _rows(batch.drop("created_at"))

    rollups = f"{work}/rollups"
    SP.run_rollups(spark, f"{out}/purchases", rollups, max_files_per_trigger=1)
    settled = P.settle_purchases(batch)
    assert _rows(SP.read_channel_rollup(spark, rollups)) == _rows(R.channel_revenue(settled))
    assert _rows(SP.read_user_rollup(spark, rollups)) == _rows(R.user_product_spend(settled))


def test_ingest_replay_and_as_of_stream_leave_outputs_unchanged(spark, sf001, work):
    from eventide.operators import events as E

    root = f"{work}/in"
    _split_table(spark, sf001, root, "event_messages", "msg_offset", [40, 80])
    read_table(spark, sf001, "user_changes").write.parquet(f"{root}/user_changes.parquet")
    out = f"{work}/out"
    SE.run_ingest(spark, root, out, max_files_per_trigger=1)
    first = _rows(spark.read.parquet(f"{out}/events").drop("batch_id"))
    _drop_last_commit(f"{out}/_checkpoints/ingest")
    SE.run_ingest(spark, root, out, max_files_per_trigger=1)
    assert _rows(spark.read.parquet(f"{out}/events").drop("batch_id")) == first

    SE.run_as_of_enrichment(spark, root, out, max_files_per_trigger=1)
    _drop_last_commit(f"{out}/_checkpoints/as_of")
    SE.run_as_of_enrichment(spark, root, out, max_files_per_trigger=1)
    streamed = _rows(spark.read.parquet(f"{out}/enriched_events").drop("batch_id"))
    timed = EV.decode_events(read_table(spark, sf001, "event_messages"), keep_msg_time=True)
    batch = _rows(E.enrich_as_of(timed, read_table(spark, sf001, "user_changes")))
    assert streamed == batch


def test_topic_load_stream_equals_batch_over_several_batches(spark, sf001, work):
    from eventide.operators.quality import topic_load
    from eventide.streaming import monitors as SM

    root = f"{work}/in"
    # the newest messages land first
    _split_table(spark, sf001, root, "event_messages", "msg_time", ["2024-02-01", "2024-03-01"], newest_first=True)
    out = f"{work}/out"
    SM.run_topic_load(spark, root, out, max_files_per_trigger=1)
    updates = spark.read.parquet(f"{out}/topic_load_updates")
    assert updates.select("batch_id").distinct().count() == 3
    got = _rows(SM.current_topic_load(updates))
    assert got == _rows(topic_load(read_table(spark, sf001, "event_messages")))


def test_capture_delay_stream_drops_redeliveries_across_batches(spark, sf001, work):
    from eventide.operators.quality import capture_delay
    from eventide.streaming import monitors as SM

    root = f"{work}/in"
    _split_table(spark, sf001, root, "user_changes", "change_seq", [250, 300], newest_first=True)
    changes = read_table(spark, sf001, "user_changes")
    # a later file redelivers the newest messages (whole-row copies)
    newest = changes.where(F.col("change_seq") >= changes.agg(F.max("change_seq")).first()[0] - 20)
    newest.coalesce(1).write.mode("append").parquet(f"{root}/user_changes.parquet")
    out = f"{work}/out"
    SM.run_capture_delay(spark, root, out, max_files_per_trigger=1)
    updates = spark.read.parquet(f"{out}/capture_delay_updates")
    assert updates.select("batch_id").distinct().count() >= 3
    assert _rows(SM.current_capture_delay(updates)) == _rows(capture_delay(changes))


def test_order_arriving_after_its_event_waits_for_a_rerun(spark, work):
    from decimal import Decimal

    from eventide.schemas import FINANCIAL_ORDER, PRODUCT_ORDER, USER_EVENTS

    def t(*a):
        import datetime as dt

        return dt.datetime(*a, tzinfo=dt.timezone.utc)

    root = f"{work}/in"
    # made-up events, orders and payments of one user on two days
    day1 = spark.createDataFrame([(t(2024, 1, 1, 9), 1, "s1", "purchase", "web", 0)], USER_EVENTS)
    day2 = spark.createDataFrame([(t(2024, 1, 2, 9), 1, "s2", "purchase", "web", 0)], USER_EVENTS)

    def order(order_id, when, seq):
        return (order_id, 1, when, "Co", Decimal("10.00"), 0, Decimal("0.00"), "issued", seq)

    def payment(order_id, when, seq):
        return (order_id, 1, when, "card", "paid", Decimal("10.00"), Decimal("1.00"), Decimal("0.00"), Decimal("11.00"), "IRR", seq)

    for p in PRODUCTS:
        spark.createDataFrame([], PRODUCT_ORDER).write.parquet(f"{root}/{p}_order.parquet")
    spark.createDataFrame([payment(10, t(2024, 1, 1, 9), 1), payment(11, t(2024, 1, 2, 9), 2)], FINANCIAL_ORDER).write.parquet(
        f"{root}/financial_order.parquet"
    )
    day1.write.parquet(f"{root}/user_events.parquet")
    out = f"{work}/out"
    SP.run_purchases(spark, root, out)
    # the day-1 order lands late, together with the next day's event and order
    spark.createDataFrame([order(10, t(2024, 1, 1, 9, 30), 1), order(11, t(2024, 1, 2, 9, 30), 2)], PRODUCT_ORDER).write.mode(
        "append"
    ).parquet(f"{root}/third_order.parquet")
    day2.write.mode("append").parquet(f"{root}/user_events.parquet")
    SP.run_purchases(spark, root, out)
    streamed = [r.session_id for r in spark.read.parquet(f"{out}/purchases").collect()]
    assert streamed == ["s2"]
    orders = {p: read_table(spark, root, f"{p}_order") for p in PRODUCTS}
    rerun = P.denormalize(read_table(spark, root, "user_events"), orders, read_table(spark, root, "financial_order"), DEFAULT_RUN_TIME)
    assert sorted(r.session_id for r in rerun.collect()) == ["s1", "s2"]


def test_late_event_stream_equals_batch_over_several_batches(spark, sf001, work):
    from eventide.operators.traffic import late_events
    from eventide.streaming import monitors as SM

    root = f"{work}/in"
    # the newest messages land first
    _split_table(spark, sf001, root, "event_messages", "msg_time", ["2024-02-01", "2024-03-01"], newest_first=True)
    out = f"{work}/out"
    SM.run_late_events(spark, root, out, max_files_per_trigger=1)
    updates = spark.read.parquet(f"{out}/late_event_updates")
    assert updates.select("batch_id").distinct().count() == 3
    decoded = EV.decode_events(read_table(spark, sf001, "event_messages"), keep_msg_time=True)
    assert _rows(SM.current_late_events(updates)) == _rows(late_events(decoded))
