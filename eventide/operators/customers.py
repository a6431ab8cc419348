"""Customers across all tables: their profiles, and the channel that led to each payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.dedup import latest_by_key
from eventide.operators.latest import with_latest

PAID = "paid"


def customer_profiles(dimension: DataFrame, events: DataFrame, product_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per user found in any input: attributes, site use, orders and the amount paid.

    ``product_orders`` are tagged orders in every version. Each input is
    reduced to one row per user before the joins, which then reuse that
    partitioning; a user with very many events is combined on the map side.
    """
    per_channel = events.groupBy("user_id", "channel").agg(F.count("*").alias("n"), F.max("event_time").alias("last"))
    activity = per_channel.groupBy("user_id").agg(
        F.sum("n").alias("events"),
        F.max("last").alias("last_event_time"),
        # most events first, then the smallest name
        F.min(F.struct(-F.col("n"), "channel")).getField("channel").alias("main_channel"),
    )
    orders = product_orders.groupBy("user_id", "order_id").agg(F.collect_set("product_type").alias("products"))
    ordered = orders.groupBy("user_id").agg(
        F.sum(F.size("products")).alias("orders"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("products")))).alias("products"),
    )
    latest = latest_by_key(payments, ["order_id", "user_id"], ["load_seq"])
    paid = latest.groupBy("user_id").agg(F.sum(F.when(F.col("payment_status") == PAID, F.col("net_amount"))).alias("total_paid"))

    joined = dimension.join(activity, "user_id", "full").join(ordered, "user_id", "full").join(paid, "user_id", "full")
    return joined.select(
        "user_id", "signup_date", "city", "device_type",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        "last_event_time", "main_channel",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("products", F.array().cast("array<string>")).alias("products"),
        F.coalesce("total_paid", F.lit(0)).cast("decimal(28,2)").alias("total_paid"),
    )


def last_touch(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Every paid order with the channel and session its buyer used last at or before paying.

    The latest version of a payment decides whether it is paid. Of several
    events at one moment the smallest channel, then session, counts.
    """
    paid = latest_by_key(payments, ["order_id", "user_id"], ["load_seq"]).where(F.col("payment_status") == PAID)
    paid = paid.select("order_id", "user_id", F.col("order_time").alias("paid_time"), "net_amount", "currency")
    touches = events.select("user_id", F.col("event_time").alias("touch_time"), "channel", "session_id")
    return with_latest(paid, "paid_time", touches, "touch_time", ["user_id"], "touch").select(
        *paid.columns, "touch.touch_time", "touch.channel", "touch.session_id"
    )
