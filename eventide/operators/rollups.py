"""Stored rollups and reports over settled purchases.

Inputs are settled purchase rows (one per purchase key). Sums of
``DECIMAL(18,2)`` amounts are ``DECIMAL(28,2)``. An event matched to two
orders counts twice, as the wide table holds two rows for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import utc_month


def channel_revenue(purchases: DataFrame) -> DataFrame:
    """Per channel, product and event month: purchases and revenue (sum of net amount)."""
    return purchases.groupBy("channel", "product_type", utc_month("event_time").alias("month")).agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("net_amount").alias("total_revenue"),
    )


def user_product_spend(purchases: DataFrame) -> DataFrame:
    """Per user and product: purchases and spend (sum of net amount)."""
    return purchases.groupBy("user_id", "product_type").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("net_amount").alias("total_spent"),
    )


def user_product_spend_by_month(purchases: DataFrame) -> DataFrame:
    """The user rollup kept per event month, so a month can be recomputed alone."""
    return purchases.groupBy(utc_month("event_time").alias("month"), "user_id", "product_type").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("net_amount").alias("total_spent"),
    )


def sum_user_spend_months(monthly: DataFrame) -> DataFrame:
    """Fold the per-month user rollup into the user rollup."""
    return monthly.groupBy("user_id", "product_type").agg(
        F.sum("purchase_count").cast("long").alias("purchase_count"),
        F.sum("total_spent").cast("decimal(28,2)").alias("total_spent"),
    )


def company_revenue_monthly(purchases: DataFrame) -> DataFrame:
    """Per insurer, product and event month: purchases, revenue and mean discount percentage."""
    return purchases.groupBy("company_name", "product_type", utc_month("event_time").alias("month")).agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("net_amount").alias("total_revenue"),
        F.avg(F.col("product_discount_percentage").cast("double")).alias("avg_discount_percentage"),
    )


def payment_status_breakdown(purchases: DataFrame) -> DataFrame:
    """Per event month, product, payment status and currency: purchases, net and tax."""
    return purchases.groupBy(
        utc_month("event_time").alias("month"), "product_type", "payment_status", "currency"
    ).agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("net_amount").alias("total_net"),
        F.sum("tax_amount").alias("total_tax"),
    )


def top_spenders(purchases: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the largest total net amount; ties go to the smaller id.

    Totals are aggregated per user first; the top-k then runs as a
    ``TakeOrderedAndProject`` that keeps only ``k`` rows per partition.
    """
    per_user = purchases.groupBy("user_id").agg(
        F.sum("net_amount").alias("total_spent"),
        F.count(F.lit(1)).alias("purchase_count"),
    )
    top = per_user.orderBy(F.col("total_spent").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("total_spent").desc(), F.col("user_id").asc())).cast("int"),
    )
    return ranked.select("rank", "user_id", "total_spent", "purchase_count")


def first_purchase_per_user(purchases: DataFrame) -> DataFrame:
    """Each buyer's first purchase row: least event time, then order id, then product.

    ``min`` of a struct led by the ordering columns picks the whole row in one
    aggregation, combined on the map side.
    """
    first = purchases.groupBy("user_id").agg(
        F.min(F.struct("event_time", "order_id", "product_type", "channel", "net_amount")).alias("_f")
    )
    return first.select(
        "user_id",
        F.col("_f.event_time").alias("first_purchase_time"),
        F.col("_f.channel").alias("channel"),
        F.col("_f.product_type").alias("product_type"),
        F.col("_f.order_id").alias("order_id"),
        F.col("_f.net_amount").alias("net_amount"),
    )
