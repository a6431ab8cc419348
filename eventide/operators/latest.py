"""As-of lookups: the latest fact at or before each row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICE_SECONDS = 3600


def with_latest(
    rows: DataFrame,
    row_time: str,
    facts: DataFrame,
    fact_time: str,
    keys: Sequence[str],
    name: str,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Add the struct ``name`` to each row: the fact of its keys with the greatest time at or before the row's.

    Of several facts at one time the least counts, by the facts' other columns in
    order. Rows without such a fact, or with a null key or time, get null. The time of
    each key is cut into slices, so a key with very many rows or facts is spread over many
    tasks. Only slices that hold a row are looked at fact by fact; of all others the last
    fact is enough, which a window over the slices carries forward.
    """
    keys = list(keys)
    sliced = [*keys, "_slice"]

    def placed(time: str) -> list[Column]:
        return [F.floor(F.unix_seconds(time) / slice_seconds).alias("_slice"), F.col(time).alias("_at")]

    fact = F.struct(fact_time, *[c for c in facts.columns if c not in (*keys, fact_time)])
    known = facts.select(*keys, *placed(fact_time), fact.alias("_fact"))
    asked = rows.select(*keys, *placed(row_time), F.struct("*").alias("_row"))
    # always taken from the same distinct slices, so that Spark computes these once
    places = asked.select(sliced).distinct()

    # the side that is hashed has no more rows than were asked for, so the facts need no sort
    near = known.join(places.hint("shuffle_hash"), sliced, "left_semi")
    timeline = near.withColumn("_is_row", F.lit(False)).unionByName(asked.withColumn("_is_row", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*sliced).orderBy("_at", "_is_row", F.desc("_fact")).rowsBetween(Window.unboundedPreceding, 0)
    found = timeline.withColumn("_inside", F.last("_fact", ignorenulls=True).over(so_far)).where("_is_row")

    # the greatest time first, then the least fact
    ends = known.groupBy(*sliced).agg(F.min(F.struct(-F.unix_micros("_at"), "_fact")).getField("_fact").alias("_end"))
    ends = ends.join(places.select(keys).distinct().hint("shuffle_hash"), keys, "left_semi")
    ends = ends.unionByName(places, allowMissingColumns=True)
    before = Window.partitionBy(*keys).orderBy("_slice").rangeBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*sliced, F.col("_end").isNull().alias("_asked"), F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    return found.join(carried.where("_asked").drop("_asked"), sliced, "left").select("_row.*", F.coalesce("_inside", "_carried").alias(name))
