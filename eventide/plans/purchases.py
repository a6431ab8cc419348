"""Jobs of the purchase side: settling orders, the wide table, its rollups and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import purchases as P
from eventide.operators import rollups as R
from eventide.operators.assignment import assign_orders, assignment_rows
from eventide.operators.currency import revenue_in_rials
from eventide.operators.governance import mask_purchases as mask
from eventide.plans.common import DEFAULT_RUN_TIME, UTC, Job, cached, monthly
from eventide.schemas import PRODUCTS, PURCHASE_BASE_COLUMNS, PURCHASE_COLUMNS
from eventide.sources import sinks as S

# Read of the wide table that its layout and status index serve.
SCAN_START = dt.datetime(2024, 2, 1, tzinfo=UTC)
SCAN_END = dt.datetime(2024, 3, 1, tzinfo=UTC)
SCAN_STATUSES = ["failed", "pending"]

ORDER_SORT_KEY = ("order_id", "user_id")
EVENT_SORT_KEY = ("event_time", "user_id", "session_id")
# Layout of the stored wide table within each month: payment status, then
# event time, then the purchase key. Files and row groups then cover narrow
# status and time ranges, which the status-and-time scan skips by statistics.
PURCHASE_SORT_KEY = ("payment_status", "event_time", "user_id", "session_id", "order_id", "product_type")


def _denormalized(job: Job, created_at=DEFAULT_RUN_TIME) -> DataFrame:
    return P.denormalize(job.table("user_events"), job.product_orders(), job.table("financial_order"), created_at)


def _stored_purchases(job: Job, created_at=DEFAULT_RUN_TIME) -> DataFrame:
    """Write the wide table by event month and return the stored rows (25 columns)."""
    with cached(_denormalized(job, created_at)) as wide:
        S.write_monthly(wide, job.path("purchases"), "event_time", PURCHASE_SORT_KEY)
        schema = monthly(wide.schema)
    return job.read("purchases", schema)


def _settled(job: Job) -> DataFrame:
    return P.settle_purchases(_denormalized(job))


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every product order per order, user and order month."""
    return P.current_orders(Job(spark, root, "current_orders").product_orders())


def current_payments(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every payment per order, user and payment month."""
    return P.current_payments(Job(spark, root, "current_payments").table("financial_order"))


def denormalize_purchases(spark: SparkSession, root: str, created_at: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The wide purchase table, stored by event month with its derived columns."""
    job = Job(spark, root, "denormalize_purchases")
    return _stored_purchases(job, created_at).select(*PURCHASE_COLUMNS)


def denormalize_product(spark: SparkSession, root: str, product: str, created_at: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Purchase rows contributed by one product table, without the derived columns."""
    job = Job(spark, root, f"denormalize_{product}")
    orders = P.current_orders({product: job.table(f"{product}_order")})
    payments = P.current_payments(job.table("financial_order"))
    return P.match_purchases(job.table("user_events"), orders, payments, created_at)


def denormalize_third(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows of the third-party product table."""
    return denormalize_product(spark, root, "third")


def denormalize_body(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows of the body product table."""
    return denormalize_product(spark, root, "body")


def denormalize_medical(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows of the medical product table."""
    return denormalize_product(spark, root, "medical")


def denormalize_fire(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows of the fire product table."""
    return denormalize_product(spark, root, "fire")


def add_purchase_derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """Add revenue per unit and the high-value flag to a stored wide table.

    The table is first stored with its 23 base columns (the four product
    views' rows) and registered; it is then rewritten to a fresh folder with
    the two new columns, and the table is pointed at the new version.
    """
    from eventide.plans.users import swap_table

    job = Job(spark, root, "add_purchase_derived_columns")
    orders = P.current_orders(job.product_orders())
    base = P.match_purchases(job.table("user_events"), orders, P.current_payments(job.table("financial_order")), DEFAULT_RUN_TIME)
    with cached(base) as rows:
        S.write_monthly(rows, job.path("purchases/v1"), "event_time", PURCHASE_SORT_KEY)
    stored = swap_table(spark, "denormalized_purchase_events", job.path("purchases/v1"), partitioned=True, schema=monthly(base.schema))
    derived = P.add_derived_columns(stored.select(*PURCHASE_BASE_COLUMNS))
    S.write_monthly(derived, job.path("purchases/v2"), "event_time", PURCHASE_SORT_KEY)
    table = swap_table(spark, "denormalized_purchase_events", job.path("purchases/v2"), partitioned=True, schema=monthly(derived.schema))
    return table.select(*PURCHASE_COLUMNS)


def channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue per channel, product and month."""
    return R.channel_revenue(_settled(Job(spark, root, "channel_revenue")))


def currency_normalized_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue in rials per channel, product and month, foreign payments converted at the rate of the purchase time."""
    job = Job(spark, root, "currency_normalized_revenue")
    return revenue_in_rials(_denormalized(job), job.table("currency_rates"))


def user_product_spend(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and spend per user and product."""
    return R.user_product_spend(_settled(Job(spark, root, "user_product_spend")))


def company_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, revenue and mean discount per insurer, product and month."""
    return R.company_revenue_monthly(_settled(Job(spark, root, "company_revenue_monthly")))


def payment_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, net and tax per month, product, payment status and currency."""
    return R.payment_status_breakdown(_settled(Job(spark, root, "payment_status_breakdown")))


def top_spenders(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The users with the largest total net purchase amount."""
    return R.top_spenders(_settled(Job(spark, root, "top_spenders")), k)


def first_purchase_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's first purchase: time, channel, product, order and amount."""
    return R.first_purchase_per_user(_settled(Job(spark, root, "first_purchase_per_user")))


def mask_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The masked eleven-column view of the wide table."""
    return mask(_denormalized(Job(spark, root, "mask_purchases")))


def scan_purchases(spark: SparkSession, root: str, start: dt.datetime = SCAN_START, end: dt.datetime = SCAN_END, statuses=None) -> DataFrame:
    """Purchase rows of a time range and payment statuses, read from the stored monthly table."""
    job = Job(spark, root, "scan_purchases")
    stored = _stored_purchases(job)
    return P.scan_purchases(stored, start, end, statuses or SCAN_STATUSES)


def purchase_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month: purchase events, rows, and events matched to several orders."""
    return P.fanout_by_month(_denormalized(Job(spark, root, "purchase_fanout_report")))


def orders_missing_payment(spark: SparkSession, root: str) -> DataFrame:
    """Current product orders that have no payment of the same order and user."""
    job = Job(spark, root, "orders_missing_payment")
    return P.orders_missing_payment(P.current_orders(job.product_orders()), job.table("financial_order"))


def payments_without_order(spark: SparkSession, root: str) -> DataFrame:
    """Current payments whose order and user appear in no product table."""
    job = Job(spark, root, "payments_without_order")
    orders = P.all_product_orders(job.product_orders())
    return P.payments_without_order(P.current_payments(job.table("financial_order")), orders)


def purchases_without_order(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events no same-day product order of the user can explain."""
    job = Job(spark, root, "purchases_without_order")
    return P.purchases_without_order(job.table("user_events"), P.all_product_orders(job.product_orders()))


def cross_product_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order ids held by two or more product tables."""
    job = Job(spark, root, "cross_product_orders")
    return P.cross_product_orders(P.all_product_orders(job.product_orders()))


def write_part2_tables_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Store the event, order and payment tables by month and summarise what was written.

    Each table is written partitioned by ``yyyyMM`` of its time column and
    sorted by its key within parts; the summary counts the stored rows per
    table and month from the written files. The six writes are independent,
    so they are submitted as concurrent Spark jobs and share the cluster.
    """
    from concurrent.futures import ThreadPoolExecutor

    job = Job(spark, root, "write_part2_tables_monthly")
    layout = {"user_events": ("event_time", EVENT_SORT_KEY)}
    layout.update({f"{p}_order": ("order_time", ORDER_SORT_KEY) for p in PRODUCTS})
    layout["financial_order"] = ("order_time", ORDER_SORT_KEY)

    def write(name: str) -> str:
        time_col, key = layout[name]
        S.write_monthly(job.table(name), job.path(name), time_col, key)
        return name

    with ThreadPoolExecutor(max_workers=len(layout)) as pool:
        written = list(pool.map(write, layout))
    summaries = [
        job.read(name, monthly(job.table(name).schema)).groupBy("month").count().select(
            F.lit(name).alias("table_name"),
            F.col("month").cast("int").alias("month"),
            F.col("count").alias("row_count"),
        )
        for name in written
    ]
    out = summaries[0]
    for df in summaries[1:]:
        out = out.unionByName(df)
    return out


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status changes between consecutive versions of product orders, per product and month."""
    job = Job(spark, root, "order_status_transitions")
    return P.status_transitions(P.all_product_orders(job.product_orders()))


def payment_settlement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current orders per order month and product by the outcome of their latest payment."""
    job = Job(spark, root, "payment_settlement_summary")
    return P.payment_settlement(P.current_orders(job.product_orders()), job.table("financial_order"))


def assigned_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase event with the one order it is assigned, so purchases and revenue count once."""
    job = Job(spark, root, "assigned_purchases")
    rows = assignment_rows(job.table("user_events"), P.all_product_orders(job.product_orders()))
    return assign_orders(job.store(rows, "assignment_rows"))
