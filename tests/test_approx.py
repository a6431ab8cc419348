"""Approximate jobs stay within their error bounds against exact answers."""

from __future__ import annotations

import math

from eventide.plans import governance, quality, traffic

from .compare import run_sql


def _rank_ok(values, got, p):
    """``got`` is an input value whose rank is within 0.01 n of ceil(p n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    lo = next(i for i, v in enumerate(values, 1) if v == got)
    hi = max(i for i, v in enumerate(values, 1) if v == got)
    slack = 0.01 * n
    return lo - slack <= target <= hi + slack


def test_daily_unique_users_within_five_percent(spark, sf01):
    got = {(r.event_date, r.channel): r.approx_users for r in traffic.approx_daily_unique_users(spark, sf01).collect()}
    _, exact = run_sql(sf01, """
        SELECT CAST(timezone('UTC', event_time) AS DATE), channel, count(DISTINCT user_id)
        FROM user_events GROUP BY ALL""")
    exact = {(d, c): n for d, c, n in exact}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def _check_percentiles(rows, groups, names):
    for r in rows:
        d = r.asDict()
        key = tuple(d[k] for k in groups["keys"])
        values = groups["values"][key]
        assert d[groups["count"]] == len(values)
        for name, p in names.items():
            assert _rank_ok(values, d[name], p), (key, name, d[name])


def _groups(root, sql, keys, count):
    _, rows = run_sql(root, sql)
    values = {}
    for *k, v in rows:
        values.setdefault(tuple(k), []).append(v)
    return {"keys": keys, "values": values, "count": count}


def test_premium_percentiles(spark, sf01):
    rows = traffic.approx_premium_percentiles(spark, sf01).collect()
    g = _groups(sf01, "SELECT channel, premium_amount FROM user_events WHERE premium_amount > 0", ["channel"], "quotes")
    assert len(rows) == len(g["values"])
    _check_percentiles(rows, g, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def test_query_duration_percentiles(spark, sf01):
    rows = governance.approx_query_duration_percentiles(spark, sf01).collect()
    g = _groups(sf01, "SELECT user_name, duration_ms FROM query_log", ["user_name"], "queries")
    assert len(rows) == len(g["values"])
    _check_percentiles(rows, g, {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def test_capture_delay_percentiles(spark, sf01):
    rows = quality.approx_capture_delay_percentiles(spark, sf01).collect()
    g = _groups(sf01, """
        SELECT CAST(epoch_ms(source.ts_ms) AS DATE), ts_ms - source.ts_ms
        FROM (SELECT DISTINCT ON (change_seq) * FROM user_changes WHERE source IS NOT NULL)""",
        ["change_date"], "changes")
    assert len(rows) == len(g["values"])
    _check_percentiles(rows, g, {"p50": 0.5, "p95": 0.95, "p99": 0.99})
