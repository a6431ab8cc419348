"""Streaming jobs run to completion over the available input, returning what they stored.

Each job starts its stream with ``trigger(availableNow=True)``, lets it
process every file present, and returns the final state of its output
table, which equals the batch job over the same input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import events as E
from eventide.operators import purchases as P
from eventide.operators import rollups as R
from eventide.operators import users as U
from eventide.plans.common import DEFAULT_RUN_TIME, Job, cached, monthly
from eventide.plans.purchases import PURCHASE_SORT_KEY
from eventide.schemas import ENRICHED_EVENT_COLUMNS, PRODUCTS, PURCHASE_COLUMNS
from eventide.sources import sinks as S
from eventide.sources.tables import stream_table
from eventide.streaming import events as SE
from eventide.streaming import matches as OM
from eventide.streaming import purchases as SP
from eventide.streaming import users as SU


def stream_user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension kept from the change feed read as a stream."""
    job = Job(spark, root, "stream_user_dimension")
    SU.run_user_dimension(spark, root, job.out)
    return SU.current_dimension(job.read("dim_users_log"))


def stream_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-user visits and last visit maintained as the event topic streams in.

    The dimension is built first; the stream then enriches each micro-batch
    and stores its partial state, and the answer folds all stored states.
    """
    job = Job(spark, root, "stream_user_activity")
    job.store(U.build_dimension(job.table("user_changes")), "dim_users")
    SE.run_user_activity(spark, root, job.path("dim_users"), job.out)
    return E.activity_report(job.read("activity_state"))


def enrich_events_as_of_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Events enriched with the user row as it stood when each arrived."""
    job = Job(spark, root, "enrich_events_as_of_arrival")
    SE.run_as_of_enrichment(spark, root, job.out)
    return job.read("enriched_events").select(*ENRICHED_EVENT_COLUMNS)


def stream_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The wide purchase table written micro-batch by micro-batch from the event stream."""
    job = Job(spark, root, "stream_purchases")
    SP.run_purchases(spark, root, job.out)
    wide = P.denormalize(job.table("user_events"), job.product_orders(), job.table("financial_order"), DEFAULT_RUN_TIME)
    return job.read("purchases", wide.schema).select(*PURCHASE_COLUMNS)


def stream_order_matches(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events matched to the orders of their user and day while both stream in."""
    job = Job(spark, root, "stream_order_matches")
    orders = {p: stream_table(spark, root, f"{p}_order") for p in PRODUCTS}
    OM.run_order_matches(spark, OM.arrivals(stream_table(spark, root, "user_events"), orders), job.out)
    return OM.current_matches(spark, job.out)


def stream_purchase_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Both purchase rollups built from the stored wide table and kept current by a stream.

    The wide table is stored first by a batch load; the rollup job builds
    both rollups from those rows, then follows the table's folder as a
    stream, recomputing only the months that new files touch.
    """
    job = Job(spark, root, "stream_purchase_rollups")
    wide = P.denormalize(job.table("user_events"), job.product_orders(), job.table("financial_order"), DEFAULT_RUN_TIME)
    with cached(wide) as rows:
        S.write_monthly(rows, job.path("purchases"), "event_time", PURCHASE_SORT_KEY)
    SP.run_rollups(spark, job.path("purchases"), job.path("rollups"), schema=monthly(wide.schema))
    by_user, by_channel = (monthly(f(wide).schema) for f in (R.user_product_spend_by_month, R.channel_revenue))
    job.store(SP.read_user_rollup(spark, job.path("rollups"), by_user), "user_product_spend")
    return SP.read_channel_rollup(spark, job.path("rollups"), by_channel).withColumn("month", F.col("month").cast("int"))


def stream_topic_load(spark: SparkSession, root: str) -> DataFrame:
    """Messages, bytes and null values per topic and hour, kept by a stream."""
    from eventide.streaming import monitors as SM

    job = Job(spark, root, "stream_topic_load")
    SM.run_topic_load(spark, root, job.out)
    return SM.current_topic_load(job.read("topic_load_updates"))


def stream_capture_delay(spark: SparkSession, root: str) -> DataFrame:
    """Capture delay per hour of source commit, kept by a stream over the change feed."""
    from eventide.streaming import monitors as SM

    job = Job(spark, root, "stream_capture_delay")
    SM.run_capture_delay(spark, root, job.out)
    return SM.current_capture_delay(job.read("capture_delay_updates"))


def stream_late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Late and early decoded events per arrival hour, kept by a stream over the topic."""
    from eventide.streaming import monitors as SM

    job = Job(spark, root, "stream_late_event_report")
    SM.run_late_events(spark, root, job.out)
    return SM.current_late_events(job.read("late_event_updates"))
