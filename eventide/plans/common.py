"""Helpers shared by the jobs: input tables, run folders and stored results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.schemas import PRODUCTS
from eventide.session import run_dir
from eventide.sources.tables import read_table

UTC = dt.timezone.utc

# Load time stamped on the wide purchase rows of a job run (its created_at).
DEFAULT_RUN_TIME = dt.datetime(2024, 4, 1, 0, 0, 0, tzinfo=UTC)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df``'s partitions (memory, spilling to disk) for the duration of a block.

    A range-partitioned write reads its input twice, once to sample the key
    bounds and once to write; caching an expensive input (decoding, joins,
    settling) makes the second read cheap. Lost cached blocks are recomputed
    from lineage, so an executor loss only costs time.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


class Job:
    """One run of a job: its input folder and a fresh output folder.

    ``Job(spark, root, "name")`` reads input tables from ``root`` and stores
    what it writes below a new folder in the shared working folder, so reruns
    and concurrent runs never overwrite each other's files.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root
        self.name = name
        # fixed up front so concurrent writes of one run share the folder
        self.out = run_dir(spark, name)

    def path(self, table: str) -> str:
        return f"{self.out}/{table}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def product_orders(self) -> dict[str, DataFrame]:
        return {p: self.table(f"{p}_order") for p in PRODUCTS}

    def store(self, df: DataFrame, table: str, partition_by=()) -> DataFrame:
        """Write ``df`` as Parquet below the run folder and return the stored table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self.read(table, df.schema)

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """A stored table. One that may have no rows, and so no files, needs its ``schema``."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(table))


def monthly(schema: T.StructType) -> T.StructType:
    """The schema of a table once stored by ``month``."""
    return T.StructType([*[f for f in schema.fields if f.name != "month"], T.StructField("month", T.IntegerType())])


def deduplicate_table(spark: SparkSession, src: str, dst: str, by: list[str], order_by: list | None = None, partition_by=()) -> DataFrame:
    """Rewrite the stored table at ``src`` into ``dst`` with one row per value of ``by``.

    With ``order_by`` the greatest row by that order is kept (a total order
    makes reruns reproducible); without it one whole row of each group is
    kept. The result goes to a fresh folder, never over its own input.
    """
    from eventide.operators.dedup import latest_by_key, one_row_per_key

    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("write the deduplicated table to a fresh location")
    table = spark.read.parquet(src)
    out = latest_by_key(table, by, order_by) if order_by else one_row_per_key(table, by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dst)
    return spark.read.schema(out.schema).parquet(dst)
