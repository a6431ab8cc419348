"""Reading ranges of an operational table over JDBC.

A backfill pulls an id range straight from the source database. Spark splits
the range into ``num_partitions`` strides and runs one query per stride, so
the extract is spread over the cluster instead of going through one process.
The partition bounds only shape the strides; the ``where`` on the id column is
what filters, and Spark pushes it into each stride's SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_id_range(
    spark: SparkSession,
    url: str,
    table: str,
    id_col: str,
    lo: int,
    hi: int,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """All columns of ``table`` for rows with ``lo <= id_col <= hi``, read in parallel strides."""
    df = spark.read.jdbc(
        url,
        table,
        column=id_col,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, num_partitions),
        properties=properties or {},
    )
    return df.where(F.col(id_col).between(lo, hi))


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", column_types: str | None = None, properties: dict | None = None) -> None:
    """Write rows to a JDBC table; ``column_types`` declares column types when the table is created."""
    writer = df.write.mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})
