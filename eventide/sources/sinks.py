"""Writing stored tables: clustered facts, monthly parts, keyed loads and published messages.

Every writer declares its layout explicitly. Stored tables are written to a
fresh folder and read back, which also cuts the lineage of the plan that
produced them, so a lost executor never forces recomputation from the raw
inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_date, utc_month, utc_text


def write_clustered(df: DataFrame, path: str, sort_cols: Sequence, mode: str = "append") -> None:
    """Append a fact table in sort-key order; duplicates stay.

    Range partitioning on the sort key gives each file a narrow key range, so
    Parquet min/max statistics let later filters on the key skip files.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in sort_cols]
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .write.mode(mode)
        .parquet(path)
    )


def with_month(df: DataFrame, time_col: str, month_col: str = "month") -> DataFrame:
    """Add ``yyyyMM`` (UTC) of ``time_col`` as the partition column."""
    return df.withColumn(month_col, utc_month(time_col))


def write_monthly(
    df: DataFrame,
    path: str,
    time_col: str,
    sort_cols: Sequence[str],
    mode: str = "overwrite",
    month_col: str = "month",
    ranged: bool = False,
) -> None:
    """Write a table partitioned by ``yyyyMM`` of ``time_col``, sorted by its key within parts.

    Rows are range-partitioned on (month, key): each task writes a narrow key
    range of one or two months, so a large month is spread over many tasks
    and files while no task writes into every month. With dynamic partition
    overwrite, rewriting a month replaces only that month's part. Pass
    ``ranged=True`` when ``df`` is already range-partitioned on a key led by
    ``time_col`` (the month follows the time, so the ranges already group
    months) to skip a second exchange.
    """
    monthly = with_month(df, time_col, month_col)
    if not ranged:
        monthly = monthly.repartitionByRange(month_col, *sort_cols)
    (
        monthly.sortWithinPartitions(month_col, *sort_cols)
        .write.mode(mode)
        .partitionBy(month_col)
        .parquet(path)
    )


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table (partition columns are discovered from folder names)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class KeyViolation(ValueError):
    """A load would store a null or repeated key."""


def load_keyed_table(spark: SparkSession, df: DataFrame, path: str, key: str) -> int:
    """Append ``df`` to the keyed Parquet table at ``path``; return the rows loaded.

    The table is created by the first non-empty load; an empty input writes
    nothing. A null key, a key repeated within the load, or a key already in
    the table fails the load before any file is written. The checks are
    distributed: an aggregation for repeats and a semi-join for clashes.
    """
    if df.isEmpty():
        return 0
    if not df.where(F.col(key).isNull()).isEmpty():
        raise KeyViolation(f"null {key} in load")
    if not df.groupBy(key).count().where(F.col("count") > 1).isEmpty():
        raise KeyViolation(f"repeated {key} in load")
    try:
        existing = spark.read.parquet(path).select(key)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    if existing is not None and not df.join(existing, key, "left_semi").isEmpty():
        raise KeyViolation(f"{key} already stored")
    loaded = df.count()
    df.write.mode("append").parquet(path)
    return loaded


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write a plain Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def as_json_messages(events: DataFrame, time_cols: Sequence[str] = ("event_time",)) -> DataFrame:
    """Each row as one JSON object whose values are all strings.

    Times are written as ``yyyy-MM-dd HH:mm:ss`` in UTC, integers in plain
    base 10 and text unchanged. Nulls become '' so every key is always present.
    """
    fields = []
    for name in events.columns:
        col = utc_text(F.col(name)) if name in time_cols else F.col(name).cast("string")
        fields.append(F.coalesce(col, F.lit("")).alias(name))
    return events.select(F.to_json(F.struct(*fields)).alias("value"))


def publish_messages(messages: DataFrame, path: str) -> None:
    """Append messages to a topic folder, one JSON text line per message.

    The folder stands in for a broker topic; with a Kafka connector on the
    classpath the same frame goes to ``write.format("kafka")`` unchanged.
    """
    messages.write.mode("append").text(path)


def event_day(time_col: str = "event_time"):
    """UTC day of the event time, the leading sort key of the enriched table."""
    return utc_date(time_col)
