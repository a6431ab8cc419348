"""Decoding of event messages and user uploads on hand-made rows."""

from __future__ import annotations

import datetime as dt

from eventide.sources import events as EV
from eventide.sources import upload as UP

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)

# Made-up topic messages covering each decoding rule.
MESSAGES = [
    (0, '{"event_time": "2024-01-05 10:00:00.123", "user_id": "7", "session_id": "s", "channel": "web", "premium_amount": "10"}'),
    (1, '{"event_time": "2024-01-05T10:00:00.1239Z", "user_id": 8, "session_id": "s", "channel": "app", "premium_amount": 0}'),
    (2, '{"event_time": "2024-01-05 10:00:00", "user_id": "", "session_id": "s", "premium_amount": ""}'),
    (3, '{"user_id": "9"}'),
    (4, '{"event_time": "05/01/2024 10:00", "user_id": "7"}'),
    (5, '{"event_time": "2024-01-05 10:00:00", "user_id": "guest"}'),
    (6, '{"event_time": "2024-01-05 10:00:00", "user_id": "1e5"}'),
    (7, '{"event_time": "2024-01-05 10:00:00", "user_id": "99999999999999999999"}'),
    (8, '{"event_time": "2024-01-05 10:00:00", "user_id": "7", "sess'),
    (9, None),
    (10, '[1, 2]'),
    (11, '{"event_time": "2024-02-30 10:00:00", "user_id": "7"}'),
    (12, '{"event_time": "2024-01-05 10:00:00", "user_id": "-3", "premium_amount": "-5", "referrer": "x", "app_version": "1"}'),
    (13, '{"event_time": null, "user_id": null, "session_id": null, "channel": null, "premium_amount": null}'),
    (14, '{"event_time": "2024-01-05 10:00:00", "user_id": "7", "session_id": 12, "channel": "وب"}'),
]


def _messages(spark, topic="user_events"):
    rows = [(topic, 0, off, T0, value) for off, value in MESSAGES]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_time timestamp, value string")


def test_accepted_events_and_defaults(spark):
    got = {r.msg_offset: r for r in EV.decode_events(_messages(spark)).collect()}
    assert sorted(got) == [0, 1, 2, 3, 12, 13, 14]
    assert got[0].event_time == dt.datetime(2024, 1, 5, 10, 0, 0, 123000)
    assert got[0].premium_amount == 10 and got[0].user_id == 7
    assert got[1].event_time == dt.datetime(2024, 1, 5, 10, 0, 0, 123000)
    assert got[1].user_id == 8 and got[1].premium_amount == 0
    assert (got[2].user_id, got[2].premium_amount, got[2].channel) == (0, 0, "")
    assert got[3].event_time == dt.datetime(1970, 1, 1) and got[3].session_id == ""
    assert (got[12].user_id, got[12].premium_amount) == (-3, -5)
    assert (got[13].user_id, got[13].session_id, got[13].event_time) == (0, "", dt.datetime(1970, 1, 1))
    assert got[14].session_id == "12" and got[14].channel == "وب"


def test_rejects_carry_reason(spark):
    got = {r.msg_offset: r.reason for r in EV.rejected_messages(_messages(spark)).collect()}
    assert got == {
        4: "bad event_time",
        5: "bad user_id",
        6: "bad user_id",
        7: "bad user_id",
        8: "not a JSON object",
        9: "null value",
        10: "not a JSON object",
        11: "bad event_time",
    }


def test_other_topic_is_ignored(spark):
    assert EV.decode_events(_messages(spark, "user_events_replay")).count() == 0
    assert EV.decode_events(_messages(spark, "user_events_replay"), EV.REPLAY_TOPIC).count() == 7


# Made-up upload rows: padded ids, bad ids, bad dates, repeats and a conflict.
UPLOAD = [
    (" 101 ", "2023-01-02", "Tehran", "mobile"),
    ("102", "", "", "desktop"),
    ("102", "", "", "desktop"),
    ("12a4", "2023-01-02", "x", "y"),
    ("N/A", "2023-01-02", "x", "y"),
    ("", "2023-01-02", "x", "y"),
    (None, "2023-01-02", "x", "y"),
    ("103", "2023/01/02", "x", "y"),
    ("104", "2023-02-30", "x", "y"),
    ("105", "2023-01-02", "Tabriz", "Mobile"),
    ("105", "2023-01-02", "tabriz", "Mobile"),
    ("106", None, " Shiraz ", None),
    ("99999999999999999999", "2023-01-02", "x", "y"),
]


def test_upload_validation(spark):
    df = spark.createDataFrame(UPLOAD, "user_id string, signup_date string, city string, device_type string")
    validated = UP.validate_users(df)
    users = {r.user_id: r for r in UP.accepted_users(validated).collect()}
    assert sorted(users) == [101, 102, 106]
    assert users[101].signup_date == dt.date(2023, 1, 2)
    assert users[102].signup_date is None and users[102].city is None
    assert users[106].city == " Shiraz " and users[106].device_type is None
    reasons = {(r.user_id, r.signup_date): r.reason for r in UP.rejected_users(validated).collect()}
    assert reasons[("12a4", "2023-01-02")] == "bad user_id"
    assert reasons[("103", "2023/01/02")] == "bad signup_date"
    assert reasons[("104", "2023-02-30")] == "bad signup_date"
    assert reasons[("105", "2023-01-02")] == "conflicting rows for user_id"


def test_empty_upload_creates_nothing(spark, tmp_path):
    path = tmp_path / "users.csv"
    path.write_text("user_id,signup_date,city,device_type\n")
    df = UP.read_csv_table(spark, str(path))
    assert UP.accepted_users(UP.validate_users(df)).count() == 0


def test_csv_binds_columns_by_name(spark, tmp_path):
    # a made-up upload file with its columns in another order
    path = tmp_path / "users.csv"
    path.write_text('city,user_id,device_type,signup_date\n"Tehran, Iran",7,mobile,2023-01-02\n')
    df = UP.read_csv_table(spark, str(path))
    row = UP.accepted_users(UP.validate_users(df)).collect()[0]
    assert (row.user_id, row.city, row.device_type, row.signup_date) == (7, "Tehran, Iran", "mobile", dt.date(2023, 1, 2))


# ---- generated messages against a plain statement of the decoding rules

import calendar
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

_TIME = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]+))?Z?$")
_INT = re.compile(r"^[+-]?[0-9]+$")


def _expected(value):
    """What the decoder should return for one message: a row tuple or None (rejected)."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def text(name):
        v = obj.get(name)
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)

    t, u, p = text("event_time"), text("user_id"), text("premium_amount")
    when = dt.datetime(1970, 1, 1)
    if t:
        m = _TIME.match(t)
        if not m:
            return None
        y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
        if not (1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1] and h < 24 and mi < 60 and se < 60):
            return None
        ms = int(((m.group(8) or "") + "000")[:3])
        when = dt.datetime(y, mo, d, h, mi, se, ms * 1000)

    def number(v):
        if not v:
            return 0
        if not _INT.match(v) or not -(2**63) <= int(v) < 2**63:
            raise ValueError
        return int(v)

    try:
        uid, prem = number(u), number(p)
    except ValueError:
        return None
    return (when, uid, text("session_id") or "", text("channel") or "", prem)


_times = st.one_of(
    st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S.%f")[: 19 + 4]
    ),
    st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%dT%H:%M:%S") + "Z"
    ),
    st.sampled_from(["", "23/02/2024 22:31", "2024-02-30 00:00:00", "2024-13-01 00:00:00", "2024-01-01 25:00:00"]),
)
_ints = st.one_of(
    st.integers(-(2**63), 2**63 - 1).map(str),
    st.integers(-(10**6), 10**6),
    st.sampled_from(["", "guest", "1e5", "null", " 7", "99999999999999999999", "+12"]),
)
_texts = st.one_of(st.text(max_size=6), st.integers(0, 99))


@st.composite
def _generated_messages(draw):
    fields = {}
    for name, strat in (("event_time", _times), ("user_id", _ints), ("session_id", _texts), ("channel", _texts), ("premium_amount", _ints)):
        choice = draw(st.sampled_from(["value", "value", "missing", "null"]))
        if choice == "value":
            fields[name] = draw(strat)
        elif choice == "null":
            fields[name] = None
    if draw(st.booleans()):
        fields["referrer"] = draw(st.text(max_size=4))
    value = json.dumps(fields, ensure_ascii=draw(st.booleans()))
    shape = draw(st.sampled_from(["whole", "whole", "whole", "cut", "none", "array"]))
    if shape == "cut" and len(value) > 2:
        value = value[: draw(st.integers(1, len(value) - 1))]
    elif shape == "none":
        value = None
    elif shape == "array":
        value = json.dumps([fields])
    return value


@settings(max_examples=25, deadline=None)
@given(values=st.lists(_generated_messages(), min_size=1, max_size=25))
def test_decoder_follows_the_rules(spark, values):
    rows = [("user_events", 0, i, T0, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset long, msg_time timestamp, value string")
    got = {r.msg_offset: (r.event_time, r.user_id, r.session_id, r.channel, r.premium_amount) for r in EV.decode_events(df).collect()}
    want = {i: _expected(v) for i, v in enumerate(values)}
    want = {i: row for i, row in want.items() if row is not None}
    assert got == want


def _expected_users(rows):
    """Accepted users of an upload by the rules, as {id: (date, city, device)}."""
    def parse_id(v):
        if v is None:
            return None
        t = v.strip(" ")
        if not _INT.match(t) or not -(2**63) <= int(t) < 2**63:
            return None
        return int(t)

    def parse_date(v):
        if v is None or v == "":
            return (True, None)
        if not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", v):
            return (False, None)
        try:
            return (True, dt.date(int(v[:4]), int(v[5:7]), int(v[8:10])))
        except ValueError:
            return (False, None)

    variants = {}
    for r in set(rows):
        key = None if r[0] is None else r[0].strip(" ")
        variants.setdefault(key, set()).add(r)
    out = {}
    for r in rows:
        uid = parse_id(r[0])
        ok, date = parse_date(r[1])
        if uid is None or not ok or len(variants[r[0].strip(" ")]) > 1:
            continue
        out[uid] = (date, r[2] or None, r[3] or None)
    return out


_upload_ids = st.one_of(st.integers(1, 6).map(str), st.integers(1, 6).map(lambda i: f" {i} "), st.sampled_from(["12a4", "N/A", "", None]))
_upload_dates = st.one_of(
    st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2024, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["", None, "2023/05/02", "2023-02-30", "2023-1-5"]),
)
_upload_texts = st.one_of(st.sampled_from(["Tehran", "tehran", " Shiraz ", "", None, "Mobile", "mobile"]))


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(_upload_ids, _upload_dates, _upload_texts, _upload_texts), min_size=1, max_size=12))
def test_upload_validation_follows_the_rules(spark, rows):
    # repeats of a drawn row stand for exact duplicate lines in the upload
    rows = rows + rows[: len(rows) // 3]
    df = spark.createDataFrame(rows, "user_id string, signup_date string, city string, device_type string")
    got = {r.user_id: (r.signup_date, r.city, r.device_type) for r in UP.accepted_users(UP.validate_users(df)).collect()}
    assert got == _expected_users(rows)


def test_each_time_text_is_converted_once(spark):
    from eventide.functions.parsing import EVENT_TIME_PATTERN
    from eventide.sources.events import parse_messages

    messages = spark.range(1).selectExpr("'{}' AS value", "id").repartition(1)
    plan = parse_messages(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(EVENT_TIME_PATTERN) == 1
