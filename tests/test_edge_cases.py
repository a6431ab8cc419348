"""Hand-made edge cases of the operators, one small made-up input each."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from eventide.functions.money import amount_category, high_value_flag, premium_category
from eventide.operators import events as E
from eventide.operators import governance as G
from eventide.operators import purchases as P
from eventide.operators import quality as Q
from eventide.operators import users as U
from eventide.schemas import FINANCIAL_ORDER, PRODUCT_ORDER, USER_CHANGES, USER_EVENTS, USER_PROFILES

UTC = dt.timezone.utc
RUN = dt.datetime(2024, 4, 1, tzinfo=UTC)


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def change(seq, op, user, city=None, days=19723, ts_ms=1_700_000_000_000, db="mydb", table="users"):
    image = (user, days, city, "mobile")
    before = image if op in ("u", "d") else None
    after = image if op in ("r", "c", "u") else None
    return (seq, f"Struct{{user_id={user}}}", op, ts_ms, (db, table, ts_ms - 10, "false"), before, after)


def tombstone(seq, user):
    return (seq, f"Struct{{user_id={user}}}", None, None, None, None, None)


def test_id_range_is_closed(spark):
    users = spark.createDataFrame([(i, None, None, None) for i in (9, 10, 20, 21)], USER_PROFILES)
    assert sorted(r.user_id for r in U.extract_id_range(users, 10, 20).collect()) == [10, 20]


def test_snapshot_cutoff_is_strict(spark):
    users = spark.createDataFrame(
        [(1, dt.date(2024, 2, 15), "a", "b"), (2, dt.date(2024, 2, 16), "a", "b"), (3, None, "a", "b")], USER_PROFILES
    )
    assert [r.user_id for r in U.snapshot_since(users, dt.date(2024, 2, 15)).collect()] == [2]


def test_create_update_delete_tombstone(spark):
    rows = [change(1, "c", 7, "Tabriz"), change(2, "u", 7, "Tehran"), change(3, "d", 7, "Tehran"), tombstone(4, 7)]
    changes = spark.createDataFrame(rows, USER_CHANGES)
    assert [(r.user_id, r.city) for r in U.build_dimension(changes).collect()] == [(7, "Tehran")]
    assert U.build_dimension_with_deletes(changes).count() == 0
    back = changes.unionByName(spark.createDataFrame([change(5, "c", 7, "Shiraz")], USER_CHANGES))
    assert [r.city for r in U.build_dimension_with_deletes(back).collect()] == ["Shiraz"]


def test_epoch_days_become_dates(spark):
    changes = spark.createDataFrame([change(1, "r", 1, days=0), change(2, "r", 2, days=19723)], USER_CHANGES)
    got = {r.user_id: r.signup_date for r in U.build_dimension(changes).collect()}
    assert got == {1: dt.date(1970, 1, 1), 2: dt.date(2024, 1, 1)}


def test_case_sensitive_purchase_and_high_value_edges(spark):
    events = spark.createDataFrame(
        [(ts(2024, 1, 1), 1, "s", "Purchase", "web", 0), (ts(2024, 1, 1), 1, "s", "purchase", "web", 0)], USER_EVENTS
    )
    assert P.purchase_events(events).count() == 1
    nets = spark.createDataFrame([(Decimal("1000000.00"),), (Decimal("1000000.01"),)], "n decimal(18,2)")
    assert [r.f for r in nets.select(high_value_flag(F.col("n")).alias("f")).collect()] == [0, 1]


def test_unknown_user_keeps_its_event(spark):
    events = spark.createDataFrame([(0, 1, ts(2024, 1, 1), 42, "s", "web", 0)],
                                   "kafka_partition int, msg_offset long, event_time timestamp, user_id long, session_id string, channel string, premium_amount long")
    dim = spark.createDataFrame([], "user_id long, signup_date date, city string, device_type string")
    row = E.enrich(events, dim).collect()[0]
    assert (row.city, row.signup_date) == ("", dt.date(1970, 1, 1))


def _order(order_id, user, when, load_seq, price="100.00"):
    return (order_id, user, when, "Co", Decimal(price), 0, Decimal("0.00"), "issued", load_seq)


def _payment(order_id, user, when, load_seq, net="90.00"):
    return (order_id, user, when, "card", "paid", Decimal("100.00"), Decimal("9.00"), Decimal("0.00"), Decimal(net), "IRR", load_seq)


def _wide(spark, events, third, body=(), payments=()):
    ev = spark.createDataFrame(events, USER_EVENTS)
    orders = {"third": spark.createDataFrame(list(third), PRODUCT_ORDER), "body": spark.createDataFrame(list(body), PRODUCT_ORDER)}
    pay = spark.createDataFrame(list(payments), FINANCIAL_ORDER)
    return P.denormalize(ev, orders, pay, RUN)


def test_same_day_match_rules(spark):
    late = [(ts(2024, 1, 1, 23, 59, 59), 1, "s", "purchase", "web", 0)]
    assert _wide(spark, late, [_order(10, 1, ts(2024, 1, 2, 0, 0, 0), 1)], payments=[_payment(10, 1, ts(2024, 1, 2), 1)]).count() == 0
    two = [(ts(2024, 1, 1, 9), 1, "s", "purchase", "web", 0), (ts(2024, 1, 1, 10), 1, "s", "purchase", "web", 0)]
    orders = [_order(10, 1, ts(2024, 1, 1, 8), 1), _order(11, 1, ts(2024, 1, 1, 12), 2)]
    pays = [_payment(10, 1, ts(2024, 1, 1), 1), _payment(11, 1, ts(2024, 1, 1), 2)]
    assert _wide(spark, two, orders, payments=pays).count() == 4
    other_user = [_payment(10, 2, ts(2024, 1, 1), 1)]
    assert _wide(spark, two[:1], orders[:1], payments=other_user).count() == 0


def test_order_in_two_product_tables_gives_two_rows(spark):
    ev = [(ts(2024, 1, 1, 9), 1, "s", "purchase", "web", 0)]
    rows = _wide(spark, ev, [_order(10, 1, ts(2024, 1, 1, 8), 1)], [_order(10, 1, ts(2024, 1, 1, 8), 1)], [_payment(10, 1, ts(2024, 1, 1), 1)])
    assert sorted(r.product_type for r in rows.collect()) == ["body", "third"]


def test_versions_settle_within_a_month(spark):
    same_month = [_order(10, 1, ts(2024, 1, 1), 1), _order(10, 1, ts(2024, 1, 20), 2)]
    two_months = [_order(10, 1, ts(2024, 1, 31), 1), _order(10, 1, ts(2024, 2, 1), 2)]
    assert P.current_orders({"third": spark.createDataFrame(same_month, PRODUCT_ORDER)}).count() == 1
    assert P.current_orders({"third": spark.createDataFrame(two_months, PRODUCT_ORDER)}).count() == 2
    latest = P.current_orders({"third": spark.createDataFrame(same_month, PRODUCT_ORDER)}).collect()[0]
    assert latest.load_seq == 2


def test_repeated_event_counts_twice(spark):
    rows = [(1, ts(2024, 1, 1)), (1, ts(2024, 1, 1))]
    report = E.activity_report(E.activity_partials(spark.createDataFrame(rows, "user_id long, event_time timestamp")))
    assert [r.total_visits for r in report.collect()] == [2]


def test_masking_boundaries(spark):
    df = spark.createDataFrame(
        [(123456, 5_000_000, Decimal("1000000.00")), (7, 10_000_000, Decimal("5000000.00")), (-3, 10_000_001, Decimal("5000000.01"))],
        "user_id long, premium_amount long, net_amount decimal(18,2)",
    )
    got = df.select(
        F.pmod("user_id", F.lit(10000)).alias("m"),
        premium_category(F.col("premium_amount")).alias("p"),
        amount_category(F.col("net_amount")).alias("a"),
    ).collect()
    assert [tuple(r) for r in got] == [(3456, "LOW", "LOW_VALUE"), (7, "MEDIUM", "MEDIUM_VALUE"), (9997, "HIGH", "HIGH_VALUE")]


def test_access_audit_and_quota_edges(spark):
    log = spark.createDataFrame(
        [(1, ts(2024, 1, 1, 10), "analyst_user", "masked_purchase_events", "SELECT", 10, 1, 1),
         (2, ts(2024, 1, 1, 10), "report_bot", "user_events", "SELECT", 10, 1, 1),
         (3, ts(2024, 1, 1, 10), "admin_user", "anything", "INSERT", 10, 1, 1)],
        "query_id long, query_time timestamp, user_name string, table_name string, privilege string, duration_ms long, result_rows long, read_rows long",
    )
    allowed = {r.query_id: r.allowed for r in G.audit_access(log, G.members_frame(spark), G.grants_frame(spark)).collect()}
    assert allowed == {1: False, 2: False, 3: True}

    def hour_of(n):
        return spark.createDataFrame(
            [(i, ts(2024, 1, 1, 10, 0, i % 60), "product_user", "third_order", "SELECT", 1, 1, 1) for i in range(n)], log.schema
        )

    for n, over in ((500, False), (501, True)):
        row = G.quota_usage(hour_of(n), G.members_frame(spark), G.quotas_frame(spark)).collect()[0]
        assert (row.queries, row.over_queries) == (n, over)


def test_as_of_keeps_the_old_city_for_an_earlier_event(spark):
    changes = spark.createDataFrame(
        [change(1, "c", 7, "Tabriz", ts_ms=1_000), change(2, "u", 7, "Tehran", ts_ms=5_000)], USER_CHANGES
    )
    events = spark.createDataFrame(
        [(0, 1, ts(2024, 1, 1), 7, "s", "web", 0, dt.datetime.fromtimestamp(2, UTC)),
         (0, 2, ts(2024, 1, 1), 7, "s", "web", 0, dt.datetime.fromtimestamp(6, UTC))],
        "kafka_partition int, msg_offset long, event_time timestamp, user_id long, session_id string, channel string, premium_amount long, msg_time timestamp",
    )
    got = {r.msg_offset: r.city for r in E.enrich_as_of(events, changes).collect()}
    assert got == {1: "Tabriz", 2: "Tehran"}


def test_schema_drift_counts_each_kind_once(spark):
    # made-up topic messages: one extra field, one absent field, one bad value
    values = [
        '{"event_time": "2024-01-01 00:00:00", "user_id": "1", "session_id": "s", "channel": "web", "premium_amount": "0", "referrer": "x"}',
        '{"event_time": "2024-01-01 00:00:00", "user_id": "1", "session_id": "s", "premium_amount": "0"}',
        '{"event_time": "2024-01-01 00:00:00", "user_id": "x", "session_id": "s", "channel": "web", "premium_amount": "0"}',
    ]
    msgs = spark.createDataFrame([("user_events", 0, i, ts(2024, 1, 1), v) for i, v in enumerate(values)],
                                 "topic string, kafka_partition int, msg_offset long, msg_time timestamp, value string")
    got = {r.field: (r.unexpected, r.absent, r.uncastable) for r in Q.schema_drift(msgs).collect()}
    assert got["referrer"] == (1, 0, 0)
    assert got["channel"] == (0, 1, 0)
    assert got["user_id"] == (0, 0, 1)
    assert got["event_time"] == (0, 0, 0)
