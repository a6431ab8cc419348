"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from eventide.plans import customers, events, governance, purchases, quality, streams, traffic, users
from eventide.plans.reference_sql import reference_sql

from .compare import assert_same

JOBS = {
    "flatten_user_changes": users.flatten_user_changes,
    "build_user_dimension": users.build_user_dimension,
    "stream_user_dimension": streams.stream_user_dimension,
    "build_user_dimension_with_deletes": users.build_user_dimension_with_deletes,
    "user_dimension_history": users.user_dimension_history,
    "extract_user_id_range": users.extract_user_id_range,
    "snapshot_users_since": users.snapshot_users_since,
    "backfill_user_range": users.backfill_user_range,
    "replay_user_snapshot": users.replay_user_snapshot,
    "reconcile_users": users.reconcile_users,
    "load_user_upload": users.load_user_upload,
    "ingest_event_messages": events.ingest_event_messages,
    "enrich_events": events.enrich_events,
    "user_activity_report": events.user_activity_report,
    "stream_user_activity": streams.stream_user_activity,
    "city_daily_activity": events.city_daily_activity,
    "enrichment_gap_report": events.enrichment_gap_report,
    "late_event_report": events.late_event_report,
    "enrich_events_as_of_arrival": streams.enrich_events_as_of_arrival,
    "backfill_events_from_replay": events.backfill_events_from_replay,
    "topic_load": events.topic_load,
    "publish_user_events": events.publish_user_events,
    "stream_topic_load": streams.stream_topic_load,
    "stream_late_event_report": streams.stream_late_event_report,
    "stream_capture_delay": streams.stream_capture_delay,
    "schema_drift": events.schema_drift,
    "message_schema_history": events.message_schema_history,
    "daily_channel_activity": traffic.daily_channel_activity,
    "session_summary": traffic.session_summary,
    "signup_cohort_activity": traffic.signup_cohort_activity,
    "inactive_users": traffic.inactive_users,
    "device_channel_mix": traffic.device_channel_mix,
    "duplicate_event_report": traffic.duplicate_event_report,
    "purchase_conversion_by_channel": traffic.purchase_conversion_by_channel,
    "current_orders": purchases.current_orders,
    "current_payments": purchases.current_payments,
    "denormalize_purchases": purchases.denormalize_purchases,
    "add_purchase_derived_columns": purchases.add_purchase_derived_columns,
    "denormalize_third": purchases.denormalize_third,
    "denormalize_body": purchases.denormalize_body,
    "denormalize_medical": purchases.denormalize_medical,
    "denormalize_fire": purchases.denormalize_fire,
    "channel_revenue": purchases.channel_revenue,
    "stream_order_matches": streams.stream_order_matches,
    "stream_purchase_rollups": streams.stream_purchase_rollups,
    "currency_normalized_revenue": purchases.currency_normalized_revenue,
    "customer_profiles": customers.customer_profiles,
    "last_touch_attribution": customers.last_touch_attribution,
    "user_product_spend": purchases.user_product_spend,
    "company_revenue_monthly": purchases.company_revenue_monthly,
    "payment_status_breakdown": purchases.payment_status_breakdown,
    "top_spenders": purchases.top_spenders,
    "first_purchase_per_user": purchases.first_purchase_per_user,
    "mask_purchases": purchases.mask_purchases,
    "scan_purchases": purchases.scan_purchases,
    "purchase_fanout_report": purchases.purchase_fanout_report,
    "orders_missing_payment": purchases.orders_missing_payment,
    "payments_without_order": purchases.payments_without_order,
    "purchases_without_order": purchases.purchases_without_order,
    "cross_product_orders": purchases.cross_product_orders,
    "write_part2_tables_monthly": purchases.write_part2_tables_monthly,
    "audit_access": governance.audit_access,
    "quota_usage": governance.quota_usage,
    "query_load": governance.query_load,
    "capture_delay": quality.capture_delay,
    "change_feed_summary": quality.change_feed_summary,
    "purchase_funnel": traffic.purchase_funnel,
    "order_status_transitions": purchases.order_status_transitions,
    "city_spelling_variants": users.city_spelling_variants,
    "payment_settlement_summary": purchases.payment_settlement_summary,
}

ORDERED = {"user_activity_report", "stream_user_activity"}

# Jobs whose answer may rightly be empty on the smallest tables (every replayed
# event there also arrived on the main topic).
MAY_BE_EMPTY = {"backfill_events_from_replay"}


def test_every_reference_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_on_odd_rows(spark, odd, name):
    n = assert_same(JOBS[name](spark, odd), odd, reference_sql()[name], ordered=name in ORDERED)
    assert n > 0


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, sf001, name):
    n = assert_same(JOBS[name](spark, sf001), sf001, reference_sql()[name], ordered=name in ORDERED)
    assert n > 0 or name in MAY_BE_EMPTY
