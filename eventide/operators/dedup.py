"""Keeping the current row per key: the replacing-table semantics on Parquet.

Parquet files have no insert order, so every call names a total order; the
greatest row by that order wins. ``row_number() == 1`` is planned with a
partial ``WindowGroupLimit`` before the shuffle, so repeated versions of a
key are already thinned on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(order_by: Sequence[Column | str]) -> list[Column]:
    out = []
    for c in order_by:
        out.append(F.col(c).desc() if isinstance(c, str) else c)
    return out


def latest_by_key(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (strings sort descending)."""
    w = Window.partitionBy(*keys).orderBy(*_desc(order_by))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, all other columns taken together from one row of the group.

    Aggregates ``max`` of a struct of the other columns, so the row kept is
    deterministic and the aggregation combines on the map side.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(list(keys))
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*others)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])
        .select(*df.columns)
    )
