"""Audiences of channels from stored daily summaries.

A summary is a set sketch: a few thousand hash values that stand for the distinct users of a
channel on a day. Sketches of many days merge without counting a user twice,
and two merged ones tell how many users they share. Merging the same users
again changes nothing, so a day may be summarised in several parts as events arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.time import utc_date

#: Binary logarithm of the hash values a sketch keeps; the standard error is about 1 / sqrt(2 ** SKETCH_SIZE), here 0.8%.
SKETCH_SIZE = 14
SUMMARIES = T.StructType([T.StructField("channel", T.StringType()), T.StructField("users", T.BinaryType()), T.StructField("day", T.DateType())])


def add_summaries(events: DataFrame, path: str) -> None:
    """Summarise the users of ``events`` per day and channel, and add this to the summaries at ``path``."""
    summaries = events.groupBy("channel", utc_date("event_time").alias("day")).agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
    summaries.select(*SUMMARIES.names).repartition("day").write.mode("append").partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def audience_overlap(summaries: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per ordered pair of channels, the users of the first, those of both, and those of the first only.

    Both days are included. The join pairs channels, one row each, as the result does.
    """
    in_range = summaries.where(F.col("day").between(first_day, last_day))
    channels = in_range.groupBy("channel").agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))
    a = channels.select(F.col("channel").alias("channel_a"), F.col("users").alias("a"))
    b = channels.select(F.col("channel").alias("channel_b"), F.col("users").alias("b"))
    return a.join(b, F.col("channel_a") != F.col("channel_b")).select(
        "channel_a",
        "channel_b",
        F.theta_sketch_estimate("a").alias("users_a"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("users_both"),
        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("users_only_a"),
    )
