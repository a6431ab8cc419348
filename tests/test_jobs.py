"""Jobs without reference SQL, checked by round trips and brute force."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from eventide.operators import purchases as P
from eventide.operators.quality import EVENT_KEY, missing_events
from eventide.plans import events, traffic, users
from eventide.schemas import PRODUCTS, PURCHASE_COLUMNS, PURCHASE_KEY
from eventide.sources import events as EV
from eventide.sources.tables import read_table

UTC = dt.timezone.utc


def test_published_messages_decode_back_to_the_rows(spark, odd):
    published = events.publish_user_events(spark, odd)
    source = read_table(spark, odd, "user_events")
    assert published.count() == source.count()
    parsed = [json.loads(r.value) for r in published.collect()]
    assert all(set(m) == {"event_time", "user_id", "session_id", "event_type", "channel", "premium_amount"} for m in parsed)
    assert all(isinstance(v, str) for m in parsed for v in m.values())
    back = Counter(
        (dt.datetime.strptime(m["event_time"], "%Y-%m-%d %H:%M:%S"), int(m["user_id"]), m["session_id"],
         m["event_type"], m["channel"], int(m["premium_amount"]))
        for m in parsed
    )
    assert back == Counter(tuple(r) for r in source.collect())


def test_deduplicated_events_have_unique_keys_and_rerun_is_stable(spark, odd):
    out = traffic.deduplicate_user_events(spark, odd)
    keys = ["event_time", "user_id", "session_id"]
    source = read_table(spark, odd, "user_events")
    assert out.count() == source.select(*keys).distinct().count()
    assert out.groupBy(*keys).count().where("count > 1").count() == 0
    assert out.join(source, list(source.columns), "left_anti").count() == 0
    from eventide.operators.dedup import one_row_per_key

    again = one_row_per_key(out, keys)
    assert sorted(again.collect()) == sorted(out.collect())


def test_current_purchases_keeps_newest_run(spark, sf001):
    ev = read_table(spark, sf001, "user_events")
    orders = {p: read_table(spark, sf001, f"{p}_order") for p in PRODUCTS}
    pay = read_table(spark, sf001, "financial_order")
    old = P.denormalize(ev, orders, pay, dt.datetime(2024, 4, 1, tzinfo=UTC))
    new = P.denormalize(ev, orders, pay, dt.datetime(2024, 4, 2, tzinfo=UTC))
    got = P.current_purchases(old.unionByName(new)).collect()
    rows = old.unionByName(new).collect()
    best = {}
    for r in rows:
        k = tuple(r[c] for c in PURCHASE_KEY)
        rank = (r.created_at, r.net_amount)
        if k not in best or rank > best[k]:
            best[k] = rank
    assert len(got) == len(best)
    for r in got:
        assert (r.created_at, r.net_amount) == best[tuple(r[c] for c in PURCHASE_KEY)]
        assert r.created_at == dt.datetime(2024, 4, 2)
    assert list(P.current_purchases(old).columns) == list(PURCHASE_COLUMNS)


def test_missing_events_counts_lost_copies(spark, odd):
    sent = EV.decode_events(read_table(spark, odd, "event_messages")).select(*EVENT_KEY)
    sent_rows = [tuple(r) for r in sent.collect()]
    # a made-up load that lost the first copy of every event with an even user id
    seen = set()
    stored_rows = []
    for r in sent_rows:
        if r[1] % 2 == 0 and r not in seen:
            seen.add(r)
            continue
        stored_rows.append(r)
    stored = spark.createDataFrame(stored_rows, sent.schema)
    got = {tuple(r)[:5]: r.missing_copies for r in missing_events(sent, stored).collect()}
    want = Counter(sent_rows) - Counter(stored_rows)
    assert got == dict(want)


def test_load_user_upload_writes_users_and_quarantine(spark, odd):
    loaded = users.load_user_upload(spark, odd)
    assert loaded.count() == loaded.select("user_id").distinct().count() > 0
    run = loaded.inputFiles()[0].rsplit("/users/", 1)[0]
    quarantine = spark.read.parquet(f"{run}/quarantine")
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert quarantine.count() > 0
    report = spark.read.json(f"{run}/load_report").collect()[0]
    assert report.loaded_rows == loaded.count()


def test_streamed_wide_table_equals_batch_on_odd_rows(spark, odd):
    from eventide.plans import purchases, streams

    streamed = streams.stream_purchases(spark, odd).drop("created_at")
    batch = purchases.denormalize_purchases(spark, odd).drop("created_at")
    assert streamed.count() > 0
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())


def test_published_messages_equal_the_reference_as_parsed_json(spark, odd):
    from eventide.plans.reference_sql import PUBLISH_USER_EVENTS

    from .compare import run_sql

    got = Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in events.publish_user_events(spark, odd).collect())
    _, rows = run_sql(odd, PUBLISH_USER_EVENTS)
    want = Counter(json.dumps(json.loads(v), sort_keys=True) for (v,) in rows)
    assert got == want
