"""Inputs that are almost right, and tables without rows. All rows here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions.parsing import is_json_object, parse_int64
from eventide.functions.time import utc_text
from eventide.operators.purchases import scan_purchases
from eventide.operators.quality import schema_drift
from eventide.plans import events, purchases, streams, traffic
from eventide.schemas import EVENT_MESSAGES, TABLES
from eventide.sources.upload import accepted_users, read_csv_table, rejected_users, validate_users


@pytest.mark.parametrize(
    "text, valid",
    [
        ('{"user_id":"1"}', True),
        (' {"a": {"b": [1]}} ', True),
        ("{}", True),
        ('{"user_id":"1"} x', False),
        ('{"a":"1"}{"a":"2"}', False),
        ('{"a":"1"},{"a":"2"}', False),
        ('{"a":"1"},null', False),
        ("{'a':'1'}", False),
        ('{"a":"1\n2"}', False),
        ('{"a":"1","a":"2"}', True),
        ('{"a":"1"}] {}', False),
        ('{"a":NaN}', False),
        ('{"long":"' + "x" * 30_000_000 + '"}', True),
        ("[1]", False),
        ('{"a":', False),
        (None, False),
    ],
)
def test_only_one_json_object_is_accepted(spark, text, valid):
    assert spark.createDataFrame([(text,)], "v string").select(is_json_object(F.col("v"))).first()[0] is valid


def test_number_with_a_trailing_line_break_is_none(spark):
    assert spark.createDataFrame([("12\n",)], "v string").select(parse_int64(F.col("v"))).first()[0] is None


def test_equal_ids_with_different_rows_are_rejected_together(spark):
    upload = spark.createDataFrame([("12", "", "a", "x"), ("012", "", "b", "x"), ("7", "", "c", "x")], TABLES["user_upload"])
    checked = validate_users(upload)
    assert [r.user_id for r in accepted_users(checked).collect()] == [7]
    assert sorted(r.user_id for r in rejected_users(checked).collect()) == ["012", "12"]


def test_quoted_line_break_stays_in_its_cell(spark, tmp_path):
    (tmp_path / "u.csv").write_text('user_id,signup_date,city,device_type\n1,,"Two\nlines",web\n2,,B,app\n')
    assert [r.city for r in read_csv_table(spark, str(tmp_path / "u.csv")).orderBy("user_id").collect()] == ["Two\nlines", "B"]


def test_utc_text_in_an_hour_that_the_session_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp())
        assert spark.range(1).select(utc_text(F.timestamp_seconds(F.lit(at)))).first()[0] == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_scan_bounds_in_another_zone(spark, sf001):
    stored = purchases.denormalize_purchases(spark, sf001).withColumn("month", F.expr("year(event_time) * 100 + month(event_time)"))
    utc = dt.datetime(2024, 1, 31, 21, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    tehran = dt.timezone(dt.timedelta(hours=3, minutes=30))
    statuses = ["paid", "failed", "pending", "refunded"]
    want = scan_purchases(stored, *utc, statuses).count()
    assert scan_purchases(stored, *[t.astimezone(tehran) for t in utc], statuses).count() == want > 0
    assert stored.where((F.col("event_time") >= utc[0]) & (F.col("event_time") < utc[1]) & F.col("payment_status").isin(statuses)).count() == want


def test_schema_drift_of_an_empty_topic(spark):
    rows = schema_drift(spark.createDataFrame([], EVENT_MESSAGES)).collect()
    assert len(rows) == 5 and all(r.unexpected == r.absent == r.uncastable == 0 for r in rows)


def test_jobs_on_tables_without_rows(spark, tmp_path):
    root = str(tmp_path)
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    jobs = [
        purchases.write_part2_tables_monthly,
        purchases.denormalize_purchases,
        purchases.scan_purchases,
        purchases.add_purchase_derived_columns,
        streams.stream_purchases,
        streams.stream_purchase_rollups,
        events.user_activity_report,
        traffic.deduplicate_user_events,
    ]
    for job in jobs:
        assert job(spark, root).collect() == [], job.__name__
