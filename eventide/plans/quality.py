"""Data-quality jobs over the change feed, the user tables and the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import quality as Q
from eventide.operators.users import build_dimension
from eventide.plans.common import Job
from eventide.schemas import DIMENSION_COLUMNS


def capture_delay(spark: SparkSession, root: str, limit_ms: int = 60_000) -> DataFrame:
    """Per hour: changes, mean and max capture delay, and changes over the limit."""
    return Q.capture_delay(Job(spark, root, "capture_delay").table("user_changes"), limit_ms)


def approx_capture_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day: changes and approximate p50, p95, p99 of the capture delay."""
    return Q.capture_delay_percentiles(Job(spark, root, "approx_capture_delay_percentiles").table("user_changes"))


def change_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily changes and users touched per captured table and operation."""
    return Q.change_feed_summary(Job(spark, root, "change_feed_summary").table("user_changes"))


def daily_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All data-quality checks in one job: per check and day, how many were checked and failed.

    The stored table ``checks`` keeps the key of everything that failed.
    """
    job = Job(spark, root, "daily_quality_report")
    changes = job.table("user_changes")
    source = job.table("user_profiles").select(*DIMENSION_COLUMNS)
    checks = Q.check_all(source, build_dimension(changes), changes, job.table("event_messages"))
    return Q.quality_report(job.store(checks, "checks"))
