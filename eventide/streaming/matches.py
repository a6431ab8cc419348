"""Matching purchase events and product orders while both still arrive.

A join with a watermark would drop what comes too late. Here every
micro-batch is kept, and the user days that it can change are matched again from
all that has arrived. The rows of a user day are those of the last batch that
matched it, so earlier results need no rewriting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import utc_date, utc_month
from eventide.operators.dedup import latest_by_key
from eventide.operators.purchases import all_product_orders, purchase_events
from eventide.schemas import TABLES
from eventide.streaming.common import run_available, write_batch

_EVENT = ("event_time", "session_id", "channel", "premium_amount")
_ORDER = ("product_type", "order_id", "order_time", "company_name", "price", "status")
_ORDER_KEY = ["product_type", "order_id", "user_id", "month"]
_DAY = ["user_id", "day"]
MATCH_COLUMNS = ("event_time", "user_id", *_EVENT[1:], *_ORDER)

_FIELDS = {f.name: f for t in ("third_order", "user_events") for f in TABLES[t].fields} | {"product_type": T.StructField("product_type", T.StringType())}
_PLACE = [T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())]
_ARRIVALS = T.StructType([*[_FIELDS[c] for c in ("user_id", *_EVENT, *_ORDER, "load_seq")], *_PLACE, T.StructField("month", T.IntegerType())])
_MATCHES = T.StructType([*[_FIELDS[c] for c in MATCH_COLUMNS], *_PLACE])
_DAYS = T.StructType([_FIELDS["user_id"], *_PLACE])


def arrivals(events: DataFrame, orders_by_product: Mapping[str, DataFrame]) -> DataFrame:
    """Purchase events and order versions as one table or stream; the columns of the other kind are null."""
    bought = purchase_events(events).select("user_id", *_EVENT)
    ordered = all_product_orders(orders_by_product).select("user_id", *_ORDER, "load_seq")
    at = F.coalesce("event_time", "order_time")
    return bought.unionByName(ordered, allowMissingColumns=True).withColumns({"day": utc_date(at), "month": utc_month(at)})


def run_order_matches(spark: SparkSession, stream: DataFrame, out: str) -> None:
    """Take in what ``stream`` (see ``arrivals``) holds now; call again with the same ``out`` to go on.

    An order version can take matches away from the day of an older version, so
    the days of all versions of an order that arrived are matched again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/arrivals", batch_id, partition_by=("month",))
        stored = spark.read.schema(_ARRIVALS).parquet(f"{out}/arrivals")
        is_new = F.col("batch_id") == batch_id
        months = [r["month"] for r in stored.where(is_new).select("month").distinct().collect()]
        stored = stored.where(F.col("month").isin(months))
        stored = stored.join(stored.where(is_new).select("user_id", "month").distinct(), ["user_id", "month"], "left_semi")
        events, versions = stored.where(F.col("product_type").isNull()), stored.where(F.col("product_type").isNotNull())
        changed = versions.join(versions.where(is_new).select(*_ORDER_KEY).distinct(), _ORDER_KEY, "left_semi")
        days = events.where(is_new).select(*_DAY).unionAll(changed.select(*_DAY)).distinct().persist()
        try:
            orders = latest_by_key(versions, _ORDER_KEY, ["load_seq"]).select(*_DAY, *_ORDER)
            matched = events.select(*_DAY, *_EVENT).join(days, _DAY, "left_semi").join(orders, _DAY)
            write_batch(matched.select(*MATCH_COLUMNS, "day"), f"{out}/matches", batch_id)
            write_batch(days, f"{out}/days", batch_id)  # last: from now on these matches count
        finally:
            days.unpersist()

    run_available(stream, handle, f"{out}/_checkpoints/order_matches")


def current_matches(spark: SparkSession, out: str) -> DataFrame:
    """All matches as of the last batch."""
    latest = spark.read.schema(_DAYS).parquet(f"{out}/days").groupBy(*_DAY).agg(F.max("batch_id").alias("batch_id"))
    matches = spark.read.schema(_MATCHES).parquet(f"{out}/matches")
    return matches.join(latest, [*_DAY, "batch_id"], "left_semi").select(*MATCH_COLUMNS)
