"""Reading the stored input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


#: Data that a micro-batch takes at most when its caller sets no limit.
MAX_BATCH_BYTES = 32 << 30


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a stream of the files that land in it.

    The location is given as a one-name glob (``name.parque[t]``), which
    matches the table whether it is a folder of files or a single file: the
    streaming file source takes a plain path as its partition base folder and
    rejects a single file there, but lists a glob's matches directly.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    return reader.parquet(stream_glob(table_path(root, name)))


def stream_glob(path: str) -> str:
    """A glob matching exactly ``path`` (its last character as a one-letter class)."""
    return f"{path[:-1]}[{path[-1]}]"
