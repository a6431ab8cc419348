"""Jobs that describe customers across the event, order and payment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import customers as C
from eventide.operators.purchases import all_product_orders
from eventide.operators.users import build_dimension
from eventide.plans.common import Job


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Who each customer is, how they use the site, what they ordered and paid; stored and read back."""
    job = Job(spark, root, "customer_profiles")
    profiles = C.customer_profiles(
        build_dimension(job.table("user_changes")),
        job.table("user_events"),
        all_product_orders(job.product_orders()),
        job.table("financial_order"),
    )
    return job.store(profiles, "customers")


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each paid order with the channel its buyer last used before paying."""
    job = Job(spark, root, "last_touch_attribution")
    return C.last_touch(job.table("user_events"), job.table("financial_order"))
