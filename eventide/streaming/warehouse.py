"""The recurring run: take in what arrived and bring all stored tables up to date.

Each input is a stream with a checkpoint in the warehouse folder, so a run takes
in exactly what came since the last one, whatever its process. Rows are kept as
they arrived below ``intake``, by micro-batch. The stored tables are then brought up to
date from the new batches, and one commit shows them all and notes how far each
input was used. A run that breaks off between the two is made up for by the next.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import utc_month
from eventide.operators import events as E
from eventide.operators import purchases as P
from eventide.operators import rollups as R
from eventide.operators.dedup import latest_by_key
from eventide.operators.repair import PURCHASE_TABLE, affected_groups, repair_purchases
from eventide.operators.users import latest_user_rows
from eventide.schemas import DECODED_EVENT_COLUMNS, PRODUCTS, PURCHASES, TABLES, USER_PROFILES
from eventide.sources import events as EV
from eventide.sources.store import Run, Store
from eventide.streaming.common import run_available, write_batch

ORDER_INPUTS = {p: f"{p}_order" for p in PRODUCTS}
TIMES = {"user_events": "event_time", "financial_order": "order_time"} | {name: "order_time" for name in ORDER_INPUTS.values()}

#: Users keep the number of their latest change, which later changes have to exceed.
USERS = T.StructType([*USER_PROFILES.fields, T.StructField("change_seq", T.LongType())])
_TOTAL = T.DecimalType(28, 2)
_fields = lambda text: T.StructType([T.StructField(*f) for f in text])
ACTIVITY = _fields([("user_id", T.LongType()), ("total_visits", T.LongType()), ("last_visit", T.TimestampType())])
CHANNEL_REVENUE = _fields([("channel", T.StringType()), ("product_type", T.StringType()), ("purchase_count", T.LongType()), ("total_revenue", _TOTAL)])
SPEND = _fields([("user_id", T.LongType()), ("product_type", T.StringType()), ("purchase_count", T.LongType()), ("total_spent", _TOTAL)])

#: The stored tables, their schemas and what adds up to their control total.
STORED = {
    "users": (USERS, "user_id"),
    "user_activity": (ACTIVITY, "total_visits"),
    PURCHASE_TABLE: (PURCHASES, "net_amount"),
    "channel_revenue": (CHANNEL_REVENUE, "total_revenue"),
    "user_product_spend": (SPEND, "total_spent"),
}


class Intake:
    """An input's rows as they arrived, and which of them the last commit didn't use yet."""

    def __init__(self, store: Store, name: str, schema: T.StructType, monthly: bool):
        self.store, self.name = store, name
        parts = [T.StructField("month", T.IntegerType())] if monthly else []
        self.schema = T.StructType([*schema.fields, *parts, T.StructField("batch_id", T.LongType())])
        self.used = int(store.versions(f"intake/{name}").get(0, -1))

    def all(self) -> DataFrame:
        return self.store.spark.read.schema(self.schema).parquet(f"{self.store.path}/intake/{self.name}")

    def new(self) -> DataFrame:
        return self.all().where(F.col("batch_id") > self.used)

    def note(self, run: Run) -> bool:
        """Note in the commit that all batches are used; false if there is none to use."""
        latest = self.new().agg(F.max("batch_id")).first()[0]
        if latest is not None:
            run.note(f"intake/{self.name}", str(latest))
        return latest is not None


def take_in(store: Store, name: str, stream: DataFrame) -> None:
    """Keep all rows that ``stream`` has now and earlier runs didn't have."""
    path = f"{store.path}/intake"

    def messages(batch: DataFrame, batch_id: int) -> None:
        parsed = EV.parse_messages(EV.spread(batch.where(F.col("topic") == EV.EVENT_TOPIC))).persist()
        try:
            rejected = parsed.where(F.col("reason").isNotNull()).select(*EV.REJECT_COLUMNS)
            write_batch(rejected, f"{path}/rejected_messages", batch_id)
            write_batch(parsed.where(F.col("reason").isNull()).select(*DECODED_EVENT_COLUMNS), f"{path}/{name}", batch_id)
        finally:
            parsed.unpersist()

    def monthly(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("month", utc_month(TIMES[name])), f"{path}/{name}", batch_id, partition_by=("month",))

    def plain(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{path}/{name}", batch_id)

    handle: Callable = messages if name == "event_messages" else monthly if name in TIMES else plain
    run_available(stream, handle, f"{store.path}/intake_checkpoints/{name}")


def refresh(spark: SparkSession, path: str, streams: Mapping[str, DataFrame], created_at: dt.datetime) -> Store:
    """Take in the new rows of ``streams`` and update the tables below ``path``; return them.

    ``streams`` has one streaming DataFrame for each of ``user_changes``,
    ``event_messages``, ``user_events``, the product tables and
    ``financial_order``. Give the same folder and sources each time: a source's
    checkpoint knows what was taken in. Without new rows nothing changes.
    New purchase rows get ``created_at``. Messages that can't be decoded are kept with a
    reason in ``intake/rejected_messages``.
    """
    store = Store(spark, path)
    for name, stream in streams.items():
        take_in(store, name, stream)
    # a decoded event has the fields of the typed one, and where its message stood
    decoded = T.StructType([*[f for f in TABLES["event_messages"].fields if f.name in DECODED_EVENT_COLUMNS], *[f for f in TABLES["user_events"].fields if f.name in DECODED_EVENT_COLUMNS]])
    inputs = {name: Intake(store, name, decoded if name == "event_messages" else TABLES[name], name in TIMES) for name in streams}
    run = store.run()
    fresh = {name for name, rows in inputs.items() if rows.note(run)}

    if "user_changes" in fresh:
        newest = latest_user_rows(inputs["user_changes"].new()).select(USERS.names)
        users = latest_by_key(store.read("users", USERS).select(USERS.names).unionAll(newest), ["user_id"], ["change_seq"])
        run.replace_whole("users", users, ["user_id"])
    if "event_messages" in fresh:
        states = E.activity_partials(inputs["event_messages"].new())
        stored = store.read("user_activity", ACTIVITY).select("user_id", F.col("total_visits").alias("num_visits"), "last_visit")
        merged = E.merge_activity(stored.unionByName(states)).withColumnRenamed("num_visits", "total_visits")
        run.replace_whole("user_activity", merged, ["user_id"])
    if fresh & TIMES.keys():
        _update_purchases(run, inputs, created_at)
    run.commit()
    return store


def _update_purchases(run: Run, inputs: Mapping[str, Intake], created_at: dt.datetime) -> None:
    """Match again what the new events, orders and payments can affect, then both rollups of the months that change."""
    orders = {p: inputs[name].all() for p, name in ORDER_INPUTS.items()}
    new_orders = P.all_product_orders({p: inputs[name].new() for p, name in ORDER_INPUTS.items()})
    groups = affected_groups(P.all_product_orders(orders), new_orders, inputs["financial_order"].new(), inputs["user_events"].new()).persist()
    try:
        months = repair_purchases(run, inputs["user_events"].all(), orders, inputs["financial_order"].all().drop("month"), groups, created_at)
    finally:
        groups.unpersist()
    if not months:
        return
    settled = P.settle_purchases(run.read(PURCHASE_TABLE, PURCHASES, months)).persist()
    try:
        run.replace("channel_revenue", R.channel_revenue(settled), months, ["channel", "product_type"])
        run.replace("user_spend_by_month", R.user_product_spend_by_month(settled), months, ["user_id", "product_type"])
    finally:
        settled.unpersist()
    run.replace_whole("user_product_spend", R.sum_user_spend_months(run.read("user_spend_by_month", SPEND)), ["user_id", "product_type"])


def control_totals(store: Store) -> DataFrame:
    """One row per stored table: its rows and the sum of the column that is checked."""
    parts = []
    for name, (schema, column) in STORED.items():
        total = F.coalesce(F.sum(F.col(column).cast("decimal(28,2)")), F.lit(0)).cast("decimal(38,2)")
        parts.append(store.read(name, schema).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), total.alias("control_total")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out
