"""Text and storage helpers shared by the text-preparation operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir

#: White space as all operators here understand it: space, tab and the ASCII line and page breaks.
SPACES = r"[\x20\x09-\x0D]+"
#: Bits (in units of 64) of the filters that select rows by a hash before a join.
FILTER_SLOTS = 1 << 17


def words(text: Column) -> Column:
    """The white-space separated words of a text, in order."""
    return F.array_remove(F.split(text, SPACES), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder of the cluster's shared storage and read it back.

    What follows no longer depends on executors that computed the table, and
    several readers share one computation.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Stores tables like ``stored``, and removes them at the end of a ``with`` block.

    What is to outlast the block has to be stored elsewhere within it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = run_dir(spark, "scratch")

    def __enter__(self) -> Scratch:
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def slot_array(spark: SparkSession, entries: DataFrame, size: int, kind: str) -> DataFrame:
    """One row with the array ``slots``: ``value`` at each ``slot`` of ``entries``, zero elsewhere.

    ``entries`` has one row per used slot; ``size`` bounds the array, whatever the input.
    """
    zeros = spark.range(size).select(F.col("id").alias("slot"), F.lit(0).cast(kind).alias("value"))
    full = entries.select(F.col("slot").cast("long"), F.col("value").cast(kind)).unionAll(zeros)
    one_each = full.groupBy("slot").agg(F.bit_or("value").alias("value"))
    pairs = F.sort_array(F.collect_list(F.struct("slot", "value")))
    return one_each.agg(pairs.alias("pairs")).select(F.transform("pairs", lambda p: p["value"]).alias("slots"))


def may_hold(keys: DataFrame, key: str) -> Callable[[Column], Column]:
    """A test of hashes: false only for those that ``keys`` lacks in its hash column ``key``."""

    def slot(h: Column) -> Column:
        return F.shiftright(h, 6).bitwiseAND(F.lit(FILTER_SLOTS - 1))

    def bit(h: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(F.lit(63)).cast("int"))

    marks = keys.groupBy(slot(F.col(key)).alias("slot")).agg(F.bit_or(bit(F.col(key))).alias("value"))
    table = slot_array(keys.sparkSession, marks, FILTER_SLOTS, "long").scalar()
    return lambda h: F.get(table, slot(h).cast("int")).bitwiseAND(bit(h)) != 0
