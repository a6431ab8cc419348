"""Keeping the stored wide purchase table right when its inputs change later.

A purchase row depends on the events, orders and payments of one user, and its
event and order fall on one day. So whatever arrives names the users and months
that it can affect. Only those are matched again, and only months whose rows
really differ are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import utc_month
from eventide.operators import purchases as P
from eventide.schemas import PURCHASE_COLUMNS, PURCHASES
from eventide.sources.store import Run

PURCHASE_TABLE = "purchases"
#: Layout within a month: status and time ranges that a scan can skip, then the purchase key.
PURCHASE_SORT_KEY = ("payment_status", "event_time", "user_id", "session_id", "order_id", "product_type")
_GROUP = ["user_id", "month"]


def affected_groups(orders: DataFrame, new_orders: DataFrame, new_payments: DataFrame, new_events: DataFrame | None = None) -> DataFrame:
    """``user_id`` and ``month`` of all purchases that new rows can change.

    ``orders`` are all product orders, old and new, since a payment reaches
    purchases by way of its order. A new version can also take an older one's
    matches away; both lie in one month, so one group covers them.
    """
    ordered = new_orders.select("user_id", utc_month("order_time").alias("month"))
    paid = new_payments.select("order_id", "user_id").distinct()
    paid = orders.select("order_id", "user_id", utc_month("order_time").alias("month")).join(paid, ["order_id", "user_id"], "left_semi")
    groups = ordered.unionAll(paid.select(*_GROUP))
    if new_events is not None:
        groups = groups.unionAll(P.purchase_events(new_events).select("user_id", utc_month("event_time").alias("month")))
    return groups.distinct()


def _digests(purchases: DataFrame) -> DataFrame:
    """Per user and month, the number of purchase rows and a sum of their hashes; ``created_at`` doesn't count."""
    content = F.xxhash64(*[c for c in PURCHASE_COLUMNS if c != "created_at"]).cast("decimal(38,0)")
    return purchases.groupBy(*_GROUP).agg(F.struct(F.count("*").alias("n"), F.sum(content).alias("content")).alias("digest"))


def _of_months(df: DataFrame, time_col: str, months: Sequence[int]) -> DataFrame:
    """Rows of some months; a table stored by ``month`` is read in part only."""
    month = F.col("month") if "month" in df.columns else utc_month(time_col)
    return df.where(month.isin(list(months)))


def repair_purchases(
    run: Run,
    events: DataFrame,
    orders_by_product: Mapping[str, DataFrame],
    payments: DataFrame,
    groups: DataFrame,
    created_at: dt.datetime,
) -> Sequence[int]:
    """Match the purchases of ``groups`` again and replace the months that change; return these.

    ``events``, orders and ``payments`` are complete. ``groups`` (``user_id``,
    ``month``) is read several times, so pass a stored or cached table. Rows of
    other groups, and of groups that come out the same, keep their ``created_at``.
    """
    store = run.store
    months = [r["month"] for r in groups.select("month").distinct().collect()]
    if not months:
        return []
    bought = P.purchase_events(_of_months(events, "event_time", months)).withColumn("month", utc_month("event_time"))
    bought = bought.join(groups, _GROUP, "left_semi").drop("month")
    orders = P.current_orders({p: _of_months(o, "order_time", months) for p, o in orders_by_product.items()}, only=groups)
    rows = P.add_derived_columns(P.match_purchases(bought, orders, P.current_payments(payments, users=groups), created_at))
    rows = rows.withColumn("month", utc_month("event_time")).persist()
    try:
        stored = store.read(PURCHASE_TABLE, PURCHASES, months)
        before = _digests(stored.join(groups, _GROUP, "left_semi")).withColumnRenamed("digest", "old")
        compared = before.join(_digests(rows), _GROUP, "full_outer")
        changed = compared.where(~F.col("old").eqNullSafe(F.col("digest"))).select(*_GROUP).persist()
        try:
            written = sorted(r["month"] for r in changed.select("month").distinct().collect())
            kept = stored.where(F.col("month").isin(written)).join(changed, _GROUP, "left_anti")
            new = rows.join(changed, _GROUP, "left_semi")
            columns = [*PURCHASE_COLUMNS, "month"]
            run.replace(PURCHASE_TABLE, kept.select(columns).unionAll(new.select(columns)), written, PURCHASE_SORT_KEY)
        finally:
            changed.unpersist()
    finally:
        rows.unpersist()
    return written
