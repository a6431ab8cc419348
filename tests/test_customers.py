"""As-of lookups, attribution and currency conversion on a few made-up rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from eventide.operators.currency import in_rials
from eventide.operators.customers import last_touch
from eventide.schemas import CURRENCY_RATES, FINANCIAL_ORDER, USER_EVENTS


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def payment(order, user, time, status, seq):
    return (order, user, time, "card", status, Decimal(5), Decimal(0), Decimal(0), Decimal(5), "IRR", seq)


def test_last_touch_before_paying(spark):
    events = [
        (at(1), 1, "old", "login", "web", 0),
        (at(3, 5), 1, "b", "quote", "web", 0),
        (at(3, 5), 1, "a", "quote", "app", 0),
        (at(3, 5), 1, "a", "quote", "app", 0),
        (at(9), 1, "late", "quote", "partner", 0),
    ]
    payments = [
        payment(10, 1, at(8), "pending", 1), payment(10, 1, at(8), "paid", 2), payment(11, 1, at(3, 5), "paid", 3),
        payment(12, 1, at(2), "paid", 4), payment(13, 2, at(2), "paid", 5), payment(14, 1, at(8), "paid", 6), payment(14, 1, at(8), "refunded", 7),
    ]
    got = last_touch(spark.createDataFrame(events, USER_EVENTS), spark.createDataFrame(payments, FINANCIAL_ORDER))
    assert {r.order_id: (r.channel, r.session_id) for r in got.collect()} == {
        10: ("app", "a"), 11: ("app", "a"), 12: ("web", "old"), 13: (None, None),
    }
    assert got.count() == 4


def test_payments_convert_at_the_rate_of_their_time(spark):
    rates = [(1, "USD", at(2), Decimal(100)), (2, "usd ", at(2), Decimal(110)), (3, "USD", at(4), Decimal(0)), (4, "USD", at(6), Decimal(200))]
    rows = [(1, at(1), "USD"), (2, at(2), "usd"), (3, at(5), " USD"), (4, at(7), "USD"), (5, at(7), "irr"), (6, at(7), "EUR"), (7, at(7), None)]
    purchases = spark.createDataFrame([(*r, Decimal(2)) for r in rows], "id int, event_time timestamp, currency string, net_amount decimal(18,2)")
    got = {r.id: r.amount_irr for r in in_rials(purchases, spark.createDataFrame(rates, CURRENCY_RATES)).collect()}
    assert got == {1: None, 2: 220, 3: 220, 4: 400, 5: 2, 6: None, 7: None}


@pytest.mark.parametrize("seconds", [1, 3600, 10**9])
def test_slices_do_not_change_the_answer(spark, seconds):
    from eventide.operators.latest import with_latest

    facts = spark.createDataFrame([("k", at(d), d) for d in (2, 5, 20)], "k string, t timestamp, v int")
    rows = spark.createDataFrame([("k", at(d), d) for d in range(1, 31)], "k string, asked timestamp, day int")
    got = {r.day: r.fact and r.fact.v for r in with_latest(rows, "asked", facts, "t", ["k"], "fact", seconds).collect()}
    assert got == {d: None if d < 2 else 2 if d < 5 else 5 if d < 20 else 20 for d in range(1, 31)}


def test_least_of_several_facts_at_one_time(spark):
    from eventide.operators.latest import with_latest

    facts = spark.createDataFrame([("k", at(2), v) for v in (3, 1, 2)], "k string, t timestamp, v int").coalesce(1)
    rows = spark.createDataFrame([("k", at(2)), ("k", at(9)), ("k", at(1)), (None, at(9)), ("k", None)], "k string, asked timestamp")
    got = [(r.k, r.asked and r.asked.day, r.fact and r.fact.v) for r in with_latest(rows, "asked", facts, "t", ["k"], "fact").collect()]
    assert sorted(got, key=str) == sorted([("k", 2, 1), ("k", 9, 1), ("k", 1, None), (None, 9, None), ("k", None, None)], key=str)


def test_events_of_one_user_are_spread_over_tasks(spark, sf001):
    from eventide.sources.tables import read_table

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        touched = last_touch(read_table(spark, sf001, "user_events"), read_table(spark, sf001, "financial_order"))
        plan = touched._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # events are dealt by user alone only once they are reduced to one for each slice of time
    by_user = [below for line, below in zip(plan, plan[1:]) if re.search(r"Exchange hashpartitioning\(user_id#\d+L, \d+\)", line)]
    assert by_user and all(re.search("Aggregate|Union", below) for below in by_user), by_user
