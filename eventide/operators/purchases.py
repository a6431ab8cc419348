"""The wide purchase table: settling orders, matching purchases, derived columns.

Purchase events are matched to every settled product order of the same user
and UTC day, then to the settled payments of that order and user. The four
product tables are tagged and unioned *before* the joins, so one plan with two
joins replaces four plans with eight. Each join key includes the user, and the
day is part of the order match, so the many-to-many fan-out is bounded by one
user's purchases and orders on one day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.money import high_value_flag, revenue_per_unit
from eventide.functions.time import utc_date, utc_month
from eventide.operators.dedup import latest_by_key
from eventide.operators.windows import with_neighbours
from eventide.schemas import PRODUCTS, PURCHASE_BASE_COLUMNS, PURCHASE_COLUMNS, PURCHASE_KEY

PURCHASE_EVENT = "purchase"

PAYMENT_COLUMNS = (
    "payment_method",
    "payment_status",
    "total_amount",
    "tax_amount",
    "discount_amount",
    "net_amount",
    "currency",
)

ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "order_time",
    "company_name",
    "price",
    "discount_percentage",
    "discount_amount",
    "status",
    "load_seq",
)


def purchase_events(events: DataFrame) -> DataFrame:
    """Events whose type is exactly 'purchase' (case-sensitive)."""
    return events.where(F.col("event_type") == PURCHASE_EVENT)


def tag_orders(orders: DataFrame, product: str) -> DataFrame:
    """Product order rows with their ``product_type``."""
    return orders.select(F.lit(product).alias("product_type"), *ORDER_COLUMNS)


def all_product_orders(orders_by_product: Mapping[str, DataFrame]) -> DataFrame:
    """The product tables tagged and stacked, every version kept."""
    frames = [tag_orders(df, product) for product, df in orders_by_product.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def current_orders(orders_by_product: Mapping[str, DataFrame], only: DataFrame | None = None) -> DataFrame:
    """Current version per (product, order, user, order month): the greatest ``load_seq``.

    Versions that moved to another month are separate rows, as the monthly
    parts of the stored table keep them. ``only`` (columns ``user_id`` and
    ``month``) limits the result to those users and months; since every
    version of a key shares its user and month, the limit is applied before
    settling and is exact.
    """
    tagged = all_product_orders(orders_by_product).withColumn("month", utc_month("order_time"))
    if only is not None:
        tagged = tagged.join(only.select("user_id", "month").distinct(), ["user_id", "month"], "left_semi")
    latest = latest_by_key(tagged, ["product_type", "order_id", "user_id", "month"], ["load_seq"])
    return latest.select(
        "product_type", "order_id", "user_id", "month", "order_time", "company_name",
        "price", "discount_percentage", "discount_amount", "status", "load_seq",
    )


def current_payments(payments: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Current version per (order, user, payment month): the greatest ``load_seq``.

    ``users`` (column ``user_id``) limits the result to those users before
    settling, which is exact because every version of a key has its user.
    """
    keyed = payments.withColumn("month", utc_month("order_time"))
    if users is not None:
        keyed = keyed.join(users.select("user_id").distinct(), "user_id", "left_semi")
    latest = latest_by_key(keyed, ["order_id", "user_id", "month"], ["load_seq"])
    return latest.select(
        "order_id", "user_id", "month", "order_time", *PAYMENT_COLUMNS, "load_seq",
    )


def match_purchases(events: DataFrame, orders: DataFrame, payments: DataFrame, created_at: dt.datetime | Column) -> DataFrame:
    """Purchase rows: purchase events x same-day settled orders x settled payments.

    ``orders`` are settled, tagged orders (``current_orders``) and ``payments``
    settled payments (``current_payments``). No match, no row; repeated events
    repeat their rows. Returns the 23 base columns.
    """
    ev = purchase_events(events).withColumn("_day", utc_date("event_time"))
    od = orders.select(
        "user_id", "order_id", "order_time", "product_type", "company_name",
        F.col("price").alias("product_price"),
        F.col("discount_percentage").alias("product_discount_percentage"),
        F.col("discount_amount").alias("product_discount_amount"),
        F.col("status").alias("product_status"),
        utc_date("order_time").alias("_day"),
    )
    pay = payments.select("order_id", "user_id", *PAYMENT_COLUMNS)
    created = created_at if isinstance(created_at, Column) else F.lit(created_at)
    return (
        ev.join(od, ["user_id", "_day"], "inner")
        .join(pay, ["order_id", "user_id"], "inner")
        .select(
            *[c for c in PURCHASE_BASE_COLUMNS if c not in ("created_at", "source_table")],
            created.cast("timestamp").alias("created_at"),
            F.concat(F.col("product_type"), F.lit("_order")).alias("source_table"),
        )
        .select(*PURCHASE_BASE_COLUMNS)
    )


def add_derived_columns(purchases: DataFrame) -> DataFrame:
    """Revenue per unit and the high-value flag, stored beside the base columns."""
    return purchases.select(
        *PURCHASE_BASE_COLUMNS,
        revenue_per_unit("net_amount", "product_price").alias("revenue_per_unit"),
        high_value_flag(F.col("net_amount")).alias("is_high_value"),
    )


def denormalize(events: DataFrame, orders_by_product: Mapping[str, DataFrame], payments: DataFrame, created_at) -> DataFrame:
    """The wide purchase table with its derived columns (25 columns)."""
    rows = match_purchases(events, current_orders(orders_by_product), current_payments(payments), created_at)
    return add_derived_columns(rows)


def settle_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase key of one run: the row with the greatest net amount."""
    return latest_by_key(purchases, list(PURCHASE_KEY), ["net_amount"])


def current_purchases(purchases: DataFrame) -> DataFrame:
    """Newest row per purchase key across runs: greatest ``created_at``, then net amount."""
    return latest_by_key(purchases, list(PURCHASE_KEY), ["created_at", "net_amount"]).select(*PURCHASE_COLUMNS)


def scan_purchases(stored: DataFrame, start: dt.datetime, end: dt.datetime, statuses: list[str], month_col: str = "month") -> DataFrame:
    """Purchase rows with ``start <= event_time < end`` and a listed payment status.

    The UTC month bounds derived from the time range go on the partition column,
    so only the parts of those months are listed and read; the status and time
    filters reach the Parquet reader as pushed filters.
    """
    first, last = start.astimezone(dt.timezone.utc), end.astimezone(dt.timezone.utc) - dt.timedelta(microseconds=1)
    first_month = first.year * 100 + first.month
    last_month = last.year * 100 + last.month
    return stored.where(
        F.col(month_col).between(first_month, last_month)
        & (F.col("event_time") >= F.lit(start))
        & (F.col("event_time") < F.lit(end))
        & F.col("payment_status").isin(*statuses)
    ).select(*PURCHASE_COLUMNS)


def fanout_by_month(purchases: DataFrame) -> DataFrame:
    """Per event month: purchase events, purchase rows, and events matched to 2+ orders."""
    per_event = purchases.groupBy(
        utc_month("event_time").alias("month"), "user_id", "session_id", "event_time"
    ).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("order_id", "product_type").alias("_orders"),
    )
    return per_event.groupBy("month").agg(
        F.count(F.lit(1)).alias("purchase_events"),
        F.sum("_rows").cast("long").alias("purchase_rows"),
        F.count_if(F.col("_orders") >= 2).alias("multi_match_events"),
    )


def orders_missing_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Current orders with no payment of the same order and user in any version.

    Such an order has no payment under its own user, so any payment of its
    order id is another user's: ``other_user_payment`` is a semi-join on the
    order id alone.
    """
    pay_keys = payments.select("order_id", "user_id").distinct()
    missing = orders.join(pay_keys, ["order_id", "user_id"], "left_anti")
    paid_ids = pay_keys.select("order_id").distinct().withColumn("other_user_payment", F.lit(True))
    return missing.join(paid_ids, "order_id", "left").select(
        "product_type", "order_id", "user_id", "order_time", "status",
        F.coalesce(F.col("other_user_payment"), F.lit(False)).alias("other_user_payment"),
    )


def payments_without_order(payments: DataFrame, product_orders: DataFrame) -> DataFrame:
    """Current payments whose order and user appear in no product table."""
    keys = product_orders.select("order_id", "user_id")
    return payments.join(keys, ["order_id", "user_id"], "left_anti").select(
        "order_id", "user_id", "order_time", "payment_status", "net_amount", "currency",
    )


def purchases_without_order(events: DataFrame, product_orders: DataFrame) -> DataFrame:
    """Purchase event rows with no product order of the same user and UTC day."""
    days = product_orders.select("user_id", utc_date("order_time").alias("_day"))
    ev = purchase_events(events).withColumn("_day", utc_date("event_time"))
    return ev.join(days, ["user_id", "_day"], "left_anti").select(*events.columns)


def cross_product_orders(product_orders: DataFrame) -> DataFrame:
    """(order, user) pairs found in two or more product tables, with the products.

    ``collect_set`` holds at most one entry per product table (four), and it
    combines on the map side, so every version of an order is reduced before
    the single shuffle.
    """
    return (
        product_orders.groupBy("order_id", "user_id")
        .agg(F.array_sort(F.collect_set("product_type")).alias("product_types"))
        .withColumn("product_count", F.size("product_types").cast("int"))
        .where(F.col("product_count") >= 2)
    )


def status_transitions(product_orders: DataFrame, slice_width: int = 1_000_000) -> DataFrame:
    """Per product, month of the newer version and (from, to) status: version changes.

    Versions of one order (order id and user) are ordered by ``load_seq``;
    each version after the first is a transition from its predecessor's
    status, counted when the status changed. Re-inserted copies (same status)
    are not transitions. The previous version is found in slices of
    ``load_seq`` (unique within a table), so an order re-inserted very many
    times is still spread over many tasks.
    """
    versions = with_neighbours(
        product_orders.select("product_type", "order_id", "user_id", "load_seq", "order_time", "status"),
        ["product_type", "order_id", "user_id"],
        "load_seq",
        "status",
        prev_name="from_status",
        slice_width=slice_width,
    )
    return (
        versions.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status")))
        .groupBy("product_type", utc_month("order_time").alias("month"), "from_status", F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def payment_settlement(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order month, product and payment outcome: orders, their value and the net paid.

    ``orders`` are current orders; each is matched to the latest version
    (greatest ``load_seq``, any month) of the payments with its order id and
    user. The outcome is that payment's status, or ``paid_by_other_user``
    when the order id was paid only under another user, or ``missing``.
    Payments are reduced to one row per (order, user) before the join, so the
    join is one-to-one.
    """
    latest = latest_by_key(payments, ["order_id", "user_id"], ["load_seq"]).select(
        "order_id", "user_id", "payment_status", "net_amount"
    )
    paid_ids = payments.select("order_id").distinct().withColumn("_paid_id", F.lit(True))
    matched = orders.join(latest, ["order_id", "user_id"], "left").join(paid_ids, "order_id", "left")
    outcome = (
        F.when(F.col("payment_status").isNotNull(), F.col("payment_status"))
        .when(F.col("_paid_id"), F.lit("paid_by_other_user"))
        .otherwise(F.lit("missing"))
    )
    return matched.groupBy("month", "product_type", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").alias("order_value"),
        F.coalesce(F.sum("net_amount"), F.lit(0).cast("decimal(28,2)")).alias("net_paid"),
    )


PRODUCT_TABLES = {p: f"{p}_order" for p in PRODUCTS}
