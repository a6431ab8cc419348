"""Physical plans: no Python in the hot path, filters reach the scans."""

from __future__ import annotations

import pytest

from eventide.plans import events, purchases, traffic, users
from eventide.sources import sinks as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [events.city_daily_activity, purchases.channel_revenue, purchases.mask_purchases,
     traffic.session_summary, users.reconcile_users, events.late_event_report],
)
def test_no_python_udf_or_nested_loop_join(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_purchase_scan_prunes_months_and_pushes_filters(spark, sf001):
    plan = _plan(purchases.scan_purchases(spark, sf001))
    assert "PartitionFilters: [isnotnull(month" in plan
    assert "month#" in plan and "202402" in plan
    assert "PushedFilters:" in plan and "payment_status" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = traffic.daily_channel_activity(spark, sf001)
    plan = _plan(df)
    assert "ReadSchema: struct<event_time:timestamp,user_id:bigint,session_id:string,channel:string,premium_amount:bigint>" in plan


def test_monthly_layout(spark, sf001, tmp_path):
    from eventide.sources.tables import read_table

    path = str(tmp_path / "events")
    S.write_monthly(read_table(spark, sf001, "user_events"), path, "event_time", ["event_time", "user_id"])
    parts = sorted(p.name for p in tmp_path.joinpath("events").iterdir() if p.name.startswith("month="))
    assert parts and all(len(p) == len("month=202401") for p in parts)


def test_as_of_enrichment_is_an_equi_join(spark, sf001):
    from eventide.operators import events as E
    from eventide.sources import events as EV
    from eventide.sources.tables import read_table

    timed = EV.decode_events(read_table(spark, sf001, "event_messages"), keep_msg_time=True)
    df = E.enrich_as_of(timed, read_table(spark, sf001, "user_changes"))
    df.collect()
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan
    assert "Window" in plan


def test_wide_table_settles_before_the_shuffle(spark, sf001):
    df = purchases.denormalize_purchases(spark, sf001)
    from eventide.operators import purchases as P
    from eventide.plans.common import DEFAULT_RUN_TIME
    from eventide.schemas import PRODUCTS
    from eventide.sources.tables import read_table

    orders = {p: read_table(spark, sf001, f"{p}_order") for p in PRODUCTS}
    wide = P.denormalize(read_table(spark, sf001, "user_events"), orders, read_table(spark, sf001, "financial_order"), DEFAULT_RUN_TIME)
    wide.collect()
    plan = _plan(wide)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert df.count() == wide.count()
