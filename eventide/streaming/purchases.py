"""Streaming the wide purchase table and its rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import utc_month
from eventide.operators import purchases as P
from eventide.operators import rollups as R
from eventide.schemas import PRODUCTS, PURCHASE_COLUMNS
from eventide.sources.tables import read_table, stream_table
from eventide.streaming.common import run_available, write_batch


def run_purchases(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None, source: DataFrame | None = None) -> None:
    """Denormalize each micro-batch of new events into ``out/purchases``.

    Orders and payments are read afresh in every batch, limited to the users
    and months of the batch's purchases, and settled before the joins; only
    new events trigger work, so an order that lands after its
    event is joined when the job is rerun for that day. Rows are written under
    ``batch_id=<n>/month=<yyyyMM>``; a replay replaces all its batch wrote, even
    in months it no longer reaches. ``created_at`` is the batch's start time.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only the users and months of this batch's purchases can match, so
        # orders and payments are limited to them before settling.
        bought = P.purchase_events(batch).select("user_id", utc_month("event_time").alias("month"))
        orders = P.current_orders({p: read_table(spark, root, f"{p}_order") for p in PRODUCTS}, only=bought)
        payments = P.current_payments(read_table(spark, root, "financial_order"), users=bought)
        created = F.date_trunc("second", F.current_timestamp())
        rows = P.add_derived_columns(P.match_purchases(batch, orders, payments, created))
        rows = rows.withColumn("month", utc_month("event_time"))
        write_batch(rows, f"{out}/purchases", batch_id, partition_by=("month",))

    stream = stream_table(spark, root, "user_events", max_files_per_trigger) if source is None else source
    run_available(stream, handle, f"{out}/_checkpoints/purchases")


def stored_purchases(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A table stored by ``month``, such as the wide one; ``schema`` lets it be empty."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def rebuild_rollups(spark: SparkSession, purchases_path: str, out: str, months: DataFrame | None = None, schema: T.StructType | None = None) -> None:
    """Recompute both rollups for the given months (all months when None).

    Settled purchases are one row per purchase key, and the key includes the
    event time, so a month's rollup depends only on that month's rows. The
    touched months, a few numbers, go into the filter, so the other months'
    files aren't read; the results replace exactly those months'
    parts of ``out/channel_revenue`` and ``out/user_product_spend_monthly``.
    """
    stored = stored_purchases(spark, purchases_path, schema)
    if months is not None:
        stored = stored.where(F.col("month").isin([r.month for r in months.select("month").distinct().collect()]))
    settled = P.settle_purchases(stored.select(*PURCHASE_COLUMNS)).persist()
    try:
        _replace_months(R.channel_revenue(settled), f"{out}/channel_revenue")
        _replace_months(R.user_product_spend_by_month(settled), f"{out}/user_product_spend_monthly")
    finally:
        settled.unpersist()


def _replace_months(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def run_rollups(spark: SparkSession, purchases_path: str, out: str, max_files_per_trigger: int | None = None, schema: T.StructType | None = None) -> None:
    """Build both rollups from the stored rows, then keep them current as rows arrive.

    A fresh checkpoint's first micro-batch lists every file already stored,
    so it builds both rollups from the existing rows; each later micro-batch
    of new purchase files names the months it touches, and only those months
    are recomputed from the stored table. A replayed batch or a restart
    recomputes the same months to the same values.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = batch.select("month").distinct()
        rebuild_rollups(spark, purchases_path, out, months, schema)

    schema = stored_purchases(spark, purchases_path, schema).schema
    # no month at all: both rollups exist, without rows, before the first purchase does
    rebuild_rollups(spark, purchases_path, out, spark.createDataFrame([], "month int"), schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    run_available(reader.parquet(purchases_path), handle, f"{out}/_checkpoints/rollups")


def read_channel_rollup(spark: SparkSession, out: str, schema: T.StructType | None = None) -> DataFrame:
    return stored_purchases(spark, f"{out}/channel_revenue", schema).select(
        "channel", "product_type", F.col("month").cast("int").alias("month"), "purchase_count", "total_revenue"
    )


def read_user_rollup(spark: SparkSession, out: str, schema: T.StructType | None = None) -> DataFrame:
    return R.sum_user_spend_months(stored_purchases(spark, f"{out}/user_product_spend_monthly", schema))
