"""Jobs over the warehouse query log: access audit, quotas and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import governance as G
from eventide.operators import quality as Q
from eventide.operators import traffic as TR
from eventide.plans.common import Job


def audit_access(spark: SparkSession, root: str) -> DataFrame:
    """Each logged query marked allowed or not under the roles and grants."""
    log = Job(spark, root, "audit_access").table("query_log")
    return G.audit_access(log, G.members_frame(spark), G.grants_frame(spark))


def quota_usage(spark: SparkSession, root: str) -> DataFrame:
    """Hourly use per quota role, flagged against the hourly limits."""
    log = Job(spark, root, "quota_usage").table("query_log")
    return G.quota_usage(log, G.members_frame(spark), G.quotas_frame(spark))


def quota_breaches(spark: SparkSession, root: str) -> DataFrame:
    """The query that pushed a role over each hourly quota, and how many of its queries came later."""
    log = Job(spark, root, "quota_breaches").table("query_log")
    return G.quota_breaches(log, G.members_frame(spark), G.quotas_frame(spark))


def query_load(spark: SparkSession, root: str, slow_ms: int = 10_000) -> DataFrame:
    """Query count, time, rows read and slow queries per user and table."""
    return Q.query_load(Job(spark, root, "query_load").table("query_log"), slow_ms)


def approx_query_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p95 and p99 of query duration per warehouse user."""
    log = Job(spark, root, "approx_query_duration_percentiles").table("query_log")
    return TR.approx_percentiles(
        log, ["user_name"], "duration_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, "queries"
    )
