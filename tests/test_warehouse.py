"""The recurring warehouse refresh against the batch jobs over the whole input."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from collections import Counter

from pyspark.sql import functions as F

from eventide.operators import events as E
from eventide.operators import purchases as P
from eventide.operators import rollups as R
from eventide.operators.users import build_dimension
from eventide.plans.common import Job
from eventide.schemas import DIMENSION_COLUMNS, PRODUCTS, PURCHASE_COLUMNS
from eventide.sources.events import decode_events, rejected_messages
from eventide.sources.store import Store
from eventide.sources.tables import stream_table
from eventide.streaming import warehouse

INPUTS = ["user_changes", "event_messages", "user_events", *(f"{p}_order" for p in PRODUCTS), "financial_order"]
CREATED = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
ANOTHER_PROCESS = """
import sys
from eventide.session import build_session
from tests.test_warehouse import refresh
spark = build_session("refresh", master="local[4]", **{"spark.sql.shuffle.partitions": "4"})
refresh(spark, sys.argv[1])
"""


def refresh(spark, folder: str) -> Store:
    streams = {name: stream_table(spark, f"{folder}/landing", name) for name in INPUTS}
    return warehouse.refresh(spark, f"{folder}/warehouse", streams, CREATED)


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_deliveries_add_up_to_a_full_load(spark, odd):
    job = Job(spark, odd, "test_refresh")

    def deliver(part: int) -> None:
        """Rows arrive in no order of time, so orders and versions come before and after their events."""
        for name in INPUTS:
            table = job.table(name)
            key = F.xxhash64("change_seq") if name == "user_changes" else F.xxhash64(*[c for c in table.columns if c != "value"])
            table.where(F.pmod(key, F.lit(3)).isin([0, 1] if part == 0 else [2])).write.mode("append").parquet(job.path(f"landing/{name}.parquet"))

    deliver(0)
    store = refresh(spark, job.out)
    assert store.commits() == 1 and store.read(*_table("purchases")).count() > 0
    deliver(1)
    subprocess.run([sys.executable, "-c", ANOTHER_PROCESS, job.out], check=True, timeout=600)
    assert store.commits() == 2

    purchases = P.denormalize(job.table("user_events"), job.product_orders(), job.table("financial_order"), CREATED)
    settled = P.settle_purchases(purchases)
    messages = job.table("event_messages")
    expected = {
        "users": build_dimension(job.table("user_changes")).select(*DIMENSION_COLUMNS),
        "user_activity": E.activity_report(E.activity_partials(decode_events(messages))),
        "purchases": purchases.select(*PURCHASE_COLUMNS),
        "channel_revenue": R.channel_revenue(settled),
        "user_product_spend": R.user_product_spend(settled),
    }
    for name, table in expected.items():
        assert bag(store.read(*_table(name)).select(table.columns)) == bag(table), name
    rejected = spark.read.parquet(f"{store.path}/intake/rejected_messages").drop("batch_id")
    assert bag(rejected) == bag(rejected_messages(messages))

    totals = bag(warehouse.control_totals(store))
    refresh(spark, job.out)
    assert store.commits() == 2 and bag(warehouse.control_totals(store)) == totals


def _table(name: str) -> tuple:
    return name, warehouse.STORED[name][0]
