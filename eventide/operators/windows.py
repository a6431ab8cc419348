"""Ordered neighbours within a key without putting a whole key in one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task, which stalls when one key holds a large share of the rows. Here the
rows of a key are cut into slices of consecutive values of a unique ordering
column; the neighbours are found inside each slice, and a per-key window over
the slice summaries (one row per slice) supplies the neighbour across a slice
boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICE = 1_000_000


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    prev_name: str | None = None,
    next_name: str | None = None,
    slice_width: int = DEFAULT_SLICE,
) -> DataFrame:
    """Add the previous and/or next ``value_col`` within each key, ordered by ``order_col``.

    ``order_col`` must be an integer that is unique within a key (an offset
    or load sequence); a slice holds at most ``slice_width`` rows of a key.
    The first row of a key has no previous value and the last no next value.
    """
    keys = list(keys)
    sliced = df.withColumn("_slice", F.expr(f"`{order_col}` div {int(slice_width)}"))
    inside = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    sliced = sliced.select(
        "*",
        F.lag(value_col).over(inside).alias("_prev_in"),
        F.lag(order_col).over(inside).isNull().alias("_first_in"),
        F.lead(value_col).over(inside).alias("_next_in"),
        F.lead(order_col).over(inside).isNull().alias("_last_in"),
    )
    summary = sliced.groupBy(*keys, "_slice").agg(
        F.min_by(value_col, order_col).alias("_head"),
        F.max_by(value_col, order_col).alias("_tail"),
    )
    across = Window.partitionBy(*keys).orderBy("_slice")
    summary = summary.select(
        *keys,
        "_slice",
        F.lag("_tail").over(across).alias("_prev_slice"),
        F.lead("_head").over(across).alias("_next_slice"),
    )
    joined = sliced.join(summary, [*keys, "_slice"])
    out = [F.col(c) for c in df.columns]
    if prev_name:
        out.append(F.when(F.col("_first_in"), F.col("_prev_slice")).otherwise(F.col("_prev_in")).alias(prev_name))
    if next_name:
        out.append(F.when(F.col("_last_in"), F.col("_next_slice")).otherwise(F.col("_next_in")).alias(next_name))
    return joined.select(*out)
