"""Stored tables after late orders and payments, and after users were deleted."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventide.operators import purchases as P
from eventide.plans import upkeep
from eventide.plans.common import Job
from eventide.schemas import PURCHASE_COLUMNS, PURCHASES, TABLES
from eventide.sources.store import Store

UTC = dt.timezone.utc
FIRST, SECOND, THIRD = (dt.datetime(2024, 5, day, tzinfo=UTC) for day in (1, 2, 3))
CONTENT = [c for c in PURCHASE_COLUMNS if c != "created_at"]


@pytest.fixture
def job(spark, odd):
    return Job(spark, odd, "test_upkeep")


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("part", [0.0, 0.7, 1.0])
def test_repair_gives_what_a_full_load_gives(spark, job, part):
    store = Store(spark, job.path("warehouse"))
    events, orders, payments = job.table("user_events"), job.product_orders(), job.table("financial_order")

    def split(table):
        least, greatest = table.agg(F.min("load_seq"), F.max("load_seq")).first()
        cut = least + part * (greatest - least)
        return table.where(F.col("load_seq") <= cut), table.where(F.col("load_seq") > cut)

    early, late = ({p: split(o)[i] for p, o in orders.items()} for i in (0, 1))
    upkeep.load_monthly(store, {"purchases": P.denormalize(events, early, split(payments)[0], FIRST)})
    before = store.versions("purchases")
    months = upkeep.repair_stored_purchases(store, events, orders, payments, late, split(payments)[1], SECOND)
    repaired = store.read("purchases", PURCHASES)
    assert bag(repaired.select(CONTENT)) == bag(P.denormalize(events, orders, payments, FIRST).select(CONTENT))
    after = store.versions("purchases")
    assert {m for m in before | after if before.get(m) != after.get(m)} == set(months)
    assert bool(months) == (part < 1)
    assert repaired.where(F.col("month") != F.year("event_time") * 100 + F.month("event_time")).isEmpty()

    rows = bag(repaired.select(*PURCHASE_COLUMNS))
    assert upkeep.repair_stored_purchases(store, events, orders, payments, late, split(payments)[1], THIRD) == []
    assert bag(store.read("purchases", PURCHASES).select(*PURCHASE_COLUMNS)) == rows


def test_late_version_and_payment_touch_only_their_month(spark, job):
    """Made-up rows: an order moves to another day within its month; an old payment gets a newer version."""
    at = lambda month, day: dt.datetime(2024, month, day, 10, tzinfo=UTC)
    order = lambda i, user, time, seq, status="issued": (i, user, time, "Acme", 10, 0, 0, status, seq)
    pay = lambda i, user, seq, status: (i, user, at(3, 1), "card", status, 5, 0, 0, 5, "IRR", seq)
    typed = lambda schema, row: [Decimal(v) if f.dataType.typeName() == "decimal" else v for f, v in zip(schema, row)]
    frame = lambda name, rows: spark.createDataFrame([typed(TABLES[name], r) for r in rows], TABLES[name])
    events = frame("user_events", [(at(m, d), u, "s", "purchase", "web", 0) for m, d, u in [(1, 5, 1), (1, 6, 1), (2, 5, 2), (2, 5, 2)]])
    old = [order(1, 1, at(1, 5), 1), order(2, 2, at(2, 5), 2)]
    paid = [pay(1, 1, 1, "pending"), pay(2, 2, 2, "paid")]
    none = frame("body_order", [])
    tables = lambda rows: {"third": frame("third_order", rows), "body": none}
    store = Store(spark, job.path("small"))
    upkeep.load_monthly(store, {"purchases": P.denormalize(events, tables(old), frame("financial_order", paid), FIRST)})
    late, late_paid = [order(1, 1, at(1, 6), 3)], [pay(1, 1, 3, "paid")]
    payments = frame("financial_order", paid + late_paid)
    months = upkeep.repair_stored_purchases(store, events, tables(old + late), payments, tables(late), frame("financial_order", late_paid), SECOND)
    assert months == [202401]
    found = store.read("purchases", PURCHASES).select("month", F.dayofmonth("event_time"), "payment_status", F.dayofmonth("created_at"))
    assert bag(found) == {(202401, 6, "paid", 2): 1, (202402, 5, "paid", 1): 2}


def test_erasure(spark, job):
    store = Store(spark, job.path("warehouse"))
    tables = {name: job.table(name) for name in upkeep.MONTHLY if name != "purchases"}
    wide = P.denormalize(tables["user_events"], job.product_orders(), tables["financial_order"], FIRST)
    upkeep.load_monthly(store, {**tables, "purchases": wide})
    schemas = {name: PURCHASES if name == "purchases" else TABLES[name] for name in upkeep.MONTHLY}
    rows = {name: bag(store.read(name, s).select(s.names)) for name, s in schemas.items()}
    versions = {name: store.versions(name) for name in schemas}
    buyer = wide.agg(F.min("user_id")).first()[0]
    changes = job.table("user_changes")
    last = changes.agg(F.max("change_seq")).first()[0]
    copy = changes.where("op = 'd' and source.db = 'mydb' and source.table = 'users' and before.user_id is not null").limit(1)
    more = copy.withColumn("before", F.col("before").withField("user_id", F.lit(buyer))).withColumn("change_seq", F.lit(last + 1))
    changes = changes.unionByName(more)

    latest = {}
    for c in sorted(changes.collect(), key=lambda c: c["change_seq"]):
        image = c["before"] if c["op"] == "d" else c["after"]
        if c["op"] and c["source"] and (c["source"]["db"], c["source"]["table"]) == ("mydb", "users") and image and image["user_id"] is not None:
            latest[image["user_id"]] = c["op"]
    gone = {user for user, op in latest.items() if op == "d"}
    count = lambda names, user: sum(n for name in names for r, n in rows[name].items() if r[schemas[name].names.index("user_id")] == user)
    expected = {(u, count(["user_events"], u), count(upkeep.ORDER_TABLES, u), count(["financial_order"], u), count(["purchases"], u)) for u in gone}
    record = upkeep.erase_from_store(store, changes)
    assert {tuple(r) for r in record.collect()} == expected and any(r[4] for r in expected)
    for name, schema in schemas.items():
        at = schema.names.index("user_id")
        assert bag(store.read(name, schema).select(schema.names)) == {r: n for r, n in rows[name].items() if r[at] not in gone}, name
        touched = {m for m, v in versions[name].items() if store.versions(name).get(m) != v}
        held = store._parts(name, schema, versions[name], None).where(F.col("user_id").isin(list(gone)))
        assert touched == {r["month"] for r in held.select("month").distinct().collect()}, name
    commits = store.commits()
    assert {r[1:] for r in map(tuple, upkeep.erase_from_store(store, changes).collect())} == {(0, 0, 0, 0)}
    assert store.commits() == commits


def test_an_unfinished_run_is_not_seen(spark, job):
    store = Store(spark, job.path("runs"))
    rows = spark.createDataFrame([(1, 202401), (2, 202402)], "user_id long, month int")
    run = store.run()
    run.replace("t", rows, [202401, 202402], ["user_id"])
    assert store.read("t", rows.schema).count() == 0 and run.read("t", rows.schema).count() == 2
    assert run.commit() and not run.commit() and not store.run().commit()
    run = Store(spark, store.path).run()
    run.replace("t", rows.where("false"), [202401], ["user_id"])
    run.commit()
    assert bag(store.read("t", rows.schema)) == {(2, 202402): 1}
    with pytest.raises(ValueError):
        store.run().replace("t", rows, [202401], ["user_id"])
