"""Jobs that keep stored tables right: late orders and payments, and users who were deleted."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_month
from eventide.operators import purchases as P
from eventide.operators.erasure import deleted_users, erase_users
from eventide.operators.healing import BLOCK_SIZE, lagging_users, user_part
from eventide.operators.repair import PURCHASE_SORT_KEY, PURCHASE_TABLE, affected_groups, repair_purchases
from eventide.operators.users import build_dimension
from eventide.plans.common import DEFAULT_RUN_TIME, Job, cached
from eventide.schemas import DIMENSION_COLUMNS, PRODUCTS, PURCHASES, TABLES, USER_PROFILES
from eventide.sources.store import Store

ORDER_TABLES = [f"{p}_order" for p in PRODUCTS]
DIMENSION_TABLE = "dim_users"
#: Time column and sort key of the monthly tables.
MONTHLY = {
    "user_events": ("event_time", ("event_time", "user_id", "session_id")),
    **{t: ("order_time", ("order_id", "user_id")) for t in [*ORDER_TABLES, "financial_order"]},
    PURCHASE_TABLE: ("event_time", PURCHASE_SORT_KEY),
}


def load_monthly(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Store whole tables by month, all at once; months they no longer have go."""
    run = store.run()
    for name, rows in tables.items():
        time_col, sort_cols = MONTHLY[name]
        with cached(rows.withColumn("month", utc_month(time_col))) as monthly:
            months = {r["month"] for r in monthly.select("month").distinct().collect()}
            run.replace(name, monthly, sorted(months | store.versions(name).keys()), sort_cols)
    run.commit()


def repair_stored_purchases(
    store: Store,
    events: DataFrame,
    orders: Mapping[str, DataFrame],
    payments: DataFrame,
    new_orders: Mapping[str, DataFrame],
    new_payments: DataFrame,
    created_at: dt.datetime,
) -> list[int]:
    """Bring the stored purchases up to date after orders and payments arrived; return the months written.

    ``orders`` and ``payments`` are complete, the new rows included. Repeating
    the call writes nothing.
    """
    groups = affected_groups(P.all_product_orders(orders), P.all_product_orders(new_orders), new_payments)
    run = store.run()
    with cached(groups) as groups:
        months = repair_purchases(run, events, orders, payments, groups, created_at)
    run.commit()
    return list(months)


def erase_deleted_users(spark: SparkSession, root: str) -> DataFrame:
    """Store events, orders, payments and purchases, then remove the users deleted at the source; one row per user."""
    job = Job(spark, root, "erase_deleted_users")
    store = Store(spark, job.path("warehouse"))
    tables = {name: job.table(name) for name in MONTHLY if name != PURCHASE_TABLE}
    wide = P.denormalize(tables["user_events"], job.product_orders(), tables["financial_order"], DEFAULT_RUN_TIME)
    load_monthly(store, {**tables, PURCHASE_TABLE: wide})
    return erase_from_store(store, job.table("user_changes"))


def erase_from_store(store: Store, changes: DataFrame) -> DataFrame:
    """Remove the users whose latest change is a delete from all monthly tables of ``store``."""
    tables = {name: (PURCHASES if name == PURCHASE_TABLE else TABLES[name], sort_cols) for name, (_, sort_cols) in MONTHLY.items()}
    counts = {"event_rows": ["user_events"], "order_rows": ORDER_TABLES, "payment_rows": ["financial_order"], "purchase_rows": [PURCHASE_TABLE]}
    return erase_users(store, deleted_users(changes), tables, counts).select("user_id", *[F.col(c).cast("long").alias(c) for c in counts])


def store_dimension(store: Store, dimension: DataFrame) -> None:
    """Store the whole dimension in parts that can be replaced one by one."""
    run = store.run()
    with cached(dimension.select(*DIMENSION_COLUMNS, user_part().alias("month"))) as rows:
        parts = {r["month"] for r in rows.select("month").distinct().collect()}
        run.replace(DIMENSION_TABLE, rows, sorted(parts | store.versions(DIMENSION_TABLE).keys()), ["user_id"])
    run.commit()


def heal_dimension(store: Store, source: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Give lagging users their source values; return the id range and numbers of each block that had some.

    Parts of the dimension without such users keep their files. If nothing lags, nothing is written.
    """
    stored = store.read(DIMENSION_TABLE, USER_PROFILES)
    with cached(lagging_users(source, stored, block_size)) as lagging:
        found = lagging.groupBy("block").agg(
            F.min("user_id").alias("min_id"),
            F.max("user_id").alias("max_id"),
            F.count_if(F.col("status") == "missing").alias("missing"),
            F.count_if(F.col("status") == "changed").alias("changed"),
        )
        mended = lagging.select(*DIMENSION_COLUMNS, user_part().alias("month"))
        parts = sorted(r["month"] for r in mended.select("month").distinct().collect())
        if not parts:
            return store.spark.createDataFrame([], found.schema)
        run = store.run()
        kept = stored.where(F.col("month").isin(parts)).join(lagging, "user_id", "left_anti")
        run.replace(DIMENSION_TABLE, kept.select(*mended.columns).unionAll(mended), parts, ["user_id"])
        report = run.report("healed_blocks", found)
        run.commit()
    return report


def heal_user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Store the dimension of the change feed, then mend the id blocks where it lags behind the source."""
    job = Job(spark, root, "heal_user_dimension")
    store = Store(spark, job.path("warehouse"))
    store_dimension(store, build_dimension(job.table("user_changes")))
    return heal_dimension(store, job.table("user_profiles"))
