"""Access policy reports over the warehouse query log, and the masked purchase view.

The policy is a handful of rows (roles, grants, quotas), fixed by the
deployment rather than by the data, so those frames are broadcast; the query
log is only ever scanned and aggregated, never shuffled for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.money import amount_category, premium_category
from eventide.functions.time import utc_hour

# Role memberships: each named user holds exactly one role.
MEMBERS = [
    ("analyst_user", "analyst_role"),
    ("data_engineer_user", "data_engineer_role"),
    ("finance_user", "finance_role"),
    ("product_user", "product_role"),
    ("admin_user", "admin_role"),
]

PRODUCT_ORDER_TABLES = ["third_order", "body_order", "medical_order", "fire_order"]
WIDE_TABLE = "denormalized_purchase_events"

# Grants as (role, privilege, table); ALL and * match any privilege and table.
GRANTS = (
    [("analyst_role", "SELECT", WIDE_TABLE)]
    + [
        ("data_engineer_role", priv, t)
        for t in ["user_events", *PRODUCT_ORDER_TABLES, "financial_order"]
        for priv in ("SELECT", "INSERT")
    ]
    + [("finance_role", "SELECT", t) for t in ("financial_order", WIDE_TABLE)]
    + [("product_role", "SELECT", t) for t in (*PRODUCT_ORDER_TABLES, WIDE_TABLE)]
    + [("admin_role", "ALL", "*")]
)

# Hourly quotas: (role, seconds, queries, result rows, rows read).
QUOTAS = [
    ("analyst_role", 300, 1000, 1_000_000, 100_000_000),
    ("product_role", 600, 500, 500_000, 50_000_000),
]

MASKED_VIEW_COLUMNS = (
    "event_time",
    "masked_user_id",
    "session_id",
    "event_type",
    "channel",
    "premium_category",
    "product_type",
    "company_name",
    "payment_method",
    "payment_status",
    "amount_category",
)


def members_frame(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or MEMBERS, "user_name string, role string")


def grants_frame(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(rows or GRANTS, "role string, privilege string, table_name string")


def quotas_frame(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(
        rows or QUOTAS,
        "role string, max_seconds long, max_queries long, max_result_rows long, max_read_rows long",
    )


def audit_access(query_log: DataFrame, members: DataFrame, grants: DataFrame) -> DataFrame:
    """Each logged query with ``allowed``: a role of its user grants the privilege on the table.

    Members and grants are joined into a per-user permission list first, a
    policy-sized frame; the log keeps one row per query through a broadcast
    left join.
    """
    perms = (
        members.join(grants, "role")
        .groupBy("user_name")
        .agg(F.collect_set(F.struct("privilege", "table_name")).alias("_perms"))
    )
    allowed = F.exists(
        F.col("_perms"),
        lambda p: (
            ((p["privilege"] == F.col("privilege")) | (p["privilege"] == "ALL"))
            & ((p["table_name"] == F.col("table_name")) | (p["table_name"] == "*"))
        ),
    )
    return query_log.join(perms, "user_name", "left").select(
        "query_id",
        "user_name",
        "table_name",
        "privilege",
        F.coalesce(allowed, F.lit(False)).alias("allowed"),
    )


def quota_usage(query_log: DataFrame, members: DataFrame, quotas: DataFrame) -> DataFrame:
    """Use per quota role and UTC hour, each measure flagged when above its hourly limit."""
    role_of = members.join(quotas, "role")
    used = (
        query_log.join(role_of, "user_name")
        .groupBy("role", utc_hour("query_time").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("queries"),
            (F.sum("duration_ms").cast("double") / 1000.0).alias("exec_seconds"),
            F.sum("result_rows").cast("long").alias("result_rows"),
            F.sum("read_rows").cast("long").alias("read_rows"),
        )
    )
    return used.join(quotas, "role").select(
        "role",
        "hour_start",
        "queries",
        "exec_seconds",
        "result_rows",
        "read_rows",
        (F.col("exec_seconds") > F.col("max_seconds")).alias("over_time"),
        (F.col("queries") > F.col("max_queries")).alias("over_queries"),
        (F.col("result_rows") > F.col("max_result_rows")).alias("over_result_rows"),
        (F.col("read_rows") > F.col("max_read_rows")).alias("over_read_rows"),
    )


def quota_breaches(query_log: DataFrame, members: DataFrame, quotas: DataFrame) -> DataFrame:
    """The query with which a role first passed each of its hourly quotas, and how many of its queries came later.

    Within an hour, queries add up in the order of their time, then id. An hour
    may hold a storm of queries, so sums run within each second, in parallel,
    and a second pass over the seconds' totals carries them on. ``used`` is the
    total at that query; execution time is in seconds.
    """
    resources = {
        "execution_time": ("max_seconds", F.col("duration_ms").cast("decimal(38,3)") / 1000),
        "queries": ("max_queries", F.lit(1)),
        "result_rows": ("max_result_rows", F.col("result_rows")),
        "read_rows": ("max_read_rows", F.col("read_rows")),
    }
    uses = query_log.join(members.join(quotas, "role"), "user_name").select(
        "role",
        utc_hour("query_time").alias("hour_start"),
        F.unix_seconds("query_time").alias("second"),
        "query_time",
        "query_id",
        *[use.cast("decimal(28,3)").alias(name) for name, (_, use) in resources.items()],
    )
    part = ["role", "hour_start", "second"]
    so_far = Window.partitionBy(*part).orderBy("query_time", "query_id").rowsBetween(Window.unboundedPreceding, 0)
    seconds = uses.groupBy(*part).agg(*[F.sum(name).alias(name) for name in resources])
    earlier = Window.partitionBy("role", "hour_start").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    hour = Window.partitionBy("role", "hour_start")
    carried = seconds.select(
        *part, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name in resources], F.sum("queries").over(hour).alias("of_hour")
    )
    running = uses.select(*part, "query_time", "query_id", *[F.sum(name).over(so_far).alias(name) for name in resources]).join(carried, part)
    running = running.join(quotas, "role")
    total = {name: F.col(name) + F.col(f"before_{name}") for name in resources}
    measured = [
        F.struct(F.lit(name).alias("resource"), total[name].cast("decimal(38,3)").alias("used"), F.col(limit).alias("most")) for name, (limit, _) in resources.items()
    ]
    over = F.filter(F.array(*measured), lambda m: m["used"] > m["most"])
    later = (F.col("of_hour") - total["queries"]).cast("long").alias("later_queries")
    breaches = running.select("role", "hour_start", "query_time", "query_id", later, F.explode(over).alias("m"))
    first = F.min(F.struct("query_time", "query_id", F.col("m.used").alias("used"), "later_queries")).alias("first")
    return breaches.groupBy("role", "hour_start", F.col("m.resource").alias("resource")).agg(first).select(
        "role", "hour_start", "resource", "first.query_id", "first.query_time", "first.used", "first.later_queries"
    )


def mask_purchases(purchases: DataFrame) -> DataFrame:
    """The analysts' view: ids reduced modulo 10000, premium and amount bucketed.

    This reduces identifiability but is not anonymization: ids below 10000 and
    session ids pass through unchanged.
    """
    return purchases.select(
        "event_time",
        F.pmod(F.col("user_id"), F.lit(10000)).cast("long").alias("masked_user_id"),
        "session_id",
        "event_type",
        "channel",
        premium_category(F.col("premium_amount")).alias("premium_category"),
        "product_type",
        "company_name",
        "payment_method",
        "payment_status",
        amount_category(F.col("net_amount")).alias("amount_category"),
    )
