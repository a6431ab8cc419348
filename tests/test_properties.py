"""Laws of the operators, checked on generated and on real rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions.money import revenue_per_unit
from eventide.operators import events as E
from eventide.operators import purchases as P
from eventide.operators.dedup import latest_by_key, one_row_per_key
from eventide.operators.users import backfill_range, build_dimension
from eventide.plans.common import DEFAULT_RUN_TIME
from eventide.schemas import PRODUCTS, PURCHASE_BASE_COLUMNS
from eventide.sources import events as EV
from eventide.sources.tables import read_table

ts = st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2024, 12, 31))
events = st.lists(st.tuples(st.integers(0, 5), ts), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows=events, cut=st.integers(0, 40))
def test_activity_is_the_same_for_any_split(spark, rows, cut):
    df = spark.createDataFrame(rows, "user_id long, event_time timestamp")
    whole = E.activity_report(E.activity_partials(df)).collect()
    a, b = rows[:cut], rows[cut:]
    parts = [E.activity_partials(spark.createDataFrame(x, "user_id long, event_time timestamp")) for x in (a, b) if x]
    states = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    assert E.activity_report(states).collect() == whole


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 1000), st.text(max_size=3)), min_size=1, max_size=30, unique_by=lambda r: r[1]))
def test_latest_by_key_is_idempotent_and_keeps_the_greatest(spark, rows):
    df = spark.createDataFrame(rows, "k long, seq long, v string")
    once = latest_by_key(df, ["k"], ["seq"])
    twice = latest_by_key(once, ["k"], ["seq"])
    assert sorted(once.collect()) == sorted(twice.collect())
    best = {}
    for k, seq, v in rows:
        if k not in best or seq > best[k][1]:
            best[k] = (k, seq, v)
    assert sorted(tuple(r) for r in once.collect()) == sorted(best.values())


def test_one_row_per_key_takes_a_whole_row(spark):
    rows = [(1, "a", 1), (1, "b", 2), (2, "c", 3)]
    out = one_row_per_key(spark.createDataFrame(rows, "k long, x string, y long"), ["k"]).collect()
    assert len(out) == 2 and all(tuple(r) in rows for r in out)


def test_enrichment_keeps_one_row_per_event(spark, sf001):
    events = EV.decode_events(read_table(spark, sf001, "event_messages"))
    dim = build_dimension(read_table(spark, sf001, "user_changes"))
    assert E.enrich(events, dim).count() == events.count()
    timed = EV.decode_events(read_table(spark, sf001, "event_messages"), keep_msg_time=True)
    assert E.enrich_as_of(timed, read_table(spark, sf001, "user_changes")).count() == events.count()


def test_union_of_product_views_equals_wide_table(spark, sf001):
    events = read_table(spark, sf001, "user_events")
    pay = P.current_payments(read_table(spark, sf001, "financial_order"))
    orders = {p: read_table(spark, sf001, f"{p}_order") for p in PRODUCTS}
    parts = [P.match_purchases(events, P.current_orders({p: orders[p]}), pay, DEFAULT_RUN_TIME) for p in PRODUCTS]
    union = parts[0]
    for df in parts[1:]:
        union = union.unionByName(df)
    wide = P.denormalize(events, orders, read_table(spark, sf001, "financial_order"), DEFAULT_RUN_TIME)
    assert sorted(union.collect()) == sorted(wide.select(*PURCHASE_BASE_COLUMNS).collect())


def test_backfill_twice_changes_nothing(spark, sf001):
    dim = build_dimension(read_table(spark, sf001, "user_changes"))
    src = read_table(spark, sf001, "user_profiles")
    once = backfill_range(dim, src, 100000, 150000)
    twice = backfill_range(once, src, 100000, 150000)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_revenue_per_unit_truncates_toward_zero(spark):
    rows = [("2.00", "3.00", "0.66"), ("-2.00", "3.00", "-0.66"), ("5.00", "0.00", "0.00"),
            ("1.00", "-4.00", "0.00"), ("10.00", "4.00", "2.50"), ("0.01", "3.00", "0.00"),
            ("9999999999999999.99", "0.01", None)]
    df = spark.createDataFrame(rows, "n string, p string, want string").select(
        F.col("n").cast("decimal(18,2)").alias("net_amount"),
        F.col("p").cast("decimal(18,2)").alias("product_price"),
        F.col("want").cast("decimal(18,2)").alias("want"),
    )
    for r in df.select("want", revenue_per_unit().alias("got")).collect():
        assert r.got == r.want and (r.got is None or isinstance(r.got, Decimal))


def test_history_is_the_same_for_any_slice_width(spark, odd):
    from eventide.operators.users import dimension_history

    changes = read_table(spark, odd, "user_changes")
    whole = sorted(dimension_history(changes, bucket_width=10**12).collect())
    for width in (1, 7, 500):
        assert sorted(dimension_history(changes, bucket_width=width).collect()) == whole


def test_as_of_enrichment_is_the_same_for_any_slice_width(spark, odd):
    timed = EV.decode_events(read_table(spark, odd, "event_messages"), keep_msg_time=True)
    changes = read_table(spark, odd, "user_changes")
    whole = sorted(E.enrich_as_of(timed, changes, slice_ms=10**15).collect())
    for width in (1, 1000, 3_600_000):
        assert sorted(E.enrich_as_of(timed, changes, slice_ms=width).collect()) == whole


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60), st.one_of(st.none(), st.sampled_from("abc"))), min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1])), width=st.integers(1, 9))
def test_neighbours_match_plain_lag_and_lead(spark, rows, width):
    from pyspark.sql import Window

    from eventide.operators.windows import with_neighbours

    df = spark.createDataFrame(rows, "k long, seq long, v string")
    got = sorted(tuple(r) for r in with_neighbours(df, ["k"], "seq", "v", "p", "n", slice_width=width).collect())
    w = Window.partitionBy("k").orderBy("seq")
    want = sorted(tuple(r) for r in df.select("*", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n")).collect())
    assert got == want


def test_status_transitions_are_the_same_for_any_slice_width(spark, odd):
    orders = P.all_product_orders({p: read_table(spark, odd, f"{p}_order") for p in PRODUCTS})
    whole = sorted(P.status_transitions(orders, slice_width=10**15).collect())
    assert whole
    for width in (1, 3, 50):
        assert sorted(P.status_transitions(orders, slice_width=width).collect()) == whole


_user_rows = st.lists(
    st.tuples(st.integers(1, 12), st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2024, 1, 1))),
              st.one_of(st.none(), st.sampled_from(["Tehran", "tehran", "Tabriz "])), st.sampled_from(["mobile", "desktop"])),
    max_size=12,
    unique_by=lambda r: r[0],
)


@settings(max_examples=15, deadline=None)
@given(dim=_user_rows, src=_user_rows, lo=st.integers(0, 8), width=st.integers(0, 6))
def test_backfill_and_reconcile_match_a_dictionary_model(spark, dim, src, lo, width):
    from eventide.operators.users import reconcile

    schema = "user_id long, signup_date date, city string, device_type string"
    d, s = spark.createDataFrame(dim, schema), spark.createDataFrame(src, schema)
    hi = lo + width
    model = {r[0]: r for r in dim}
    model.update({r[0]: r for r in src if lo <= r[0] <= hi})
    assert sorted(tuple(r) for r in backfill_range(d, s, lo, hi).collect()) == sorted(model.values())

    left, right = {r[0]: r for r in src}, {r[0]: r for r in dim}
    want = {k: "missing" for k in left.keys() - right.keys()}
    want.update({k: "extra" for k in right.keys() - left.keys()})
    want.update({k: "changed" for k in left.keys() & right.keys() if left[k] != right[k]})
    assert {r.user_id: r.status for r in reconcile(s, d).collect()} == want


def test_calendar_helpers_at_utc_boundaries(spark):
    from eventide.functions.time import utc_date, utc_hour, utc_month

    rows = [(dt.datetime(2024, 1, 31, 23, 59, 59, 999000, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 2, 1, 0, 0, 0, tzinfo=dt.timezone.utc),),
            (dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.timezone.utc),)]
    got = spark.createDataFrame(rows, "t timestamp").select(utc_date("t"), utc_hour("t"), utc_month("t")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2024, 1, 31), dt.datetime(2024, 1, 31, 23, 0), 202401),
        (dt.date(2024, 2, 1), dt.datetime(2024, 2, 1, 0, 0), 202402),
        (dt.date(1969, 12, 31), dt.datetime(1969, 12, 31, 23, 0), 196912),
    ]
