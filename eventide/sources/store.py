"""Tables that recurring jobs keep up to date, month by month.

Files are only ever added. A run writes the months it changes below a new
version, then appends one small file to the ``commits`` folder that names the
version of every part it replaced. Readers go by that log, so all tables of a run
change at once, a run that breaks off leaves nothing to see, and a new process
goes on from the last commit. One run at a time may write.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = T.StructField("month", T.IntegerType())
#: The month of tables that aren't divided by time.
UNDIVIDED = 0
_LOG = "commit_no long, name string, month int, version string"


class Store:
    """The tables below the folder ``path``, as of each call."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG).json(f"{self.path}/commits")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG)

    def commits(self) -> int:
        """How many runs have changed something."""
        return self._log().agg(F.coalesce(F.max("commit_no"), F.lit(0))).first()[0]

    def versions(self, name: str) -> dict[int, str]:
        """The version of each month of a table, or of each numbered note."""
        log = self._log().where(F.col("name") == name).groupBy("month").agg(F.max_by("version", "commit_no").alias("version"))
        return {r["month"]: r["version"] for r in log.collect() if r["version"]}

    def read(self, name: str, schema: T.StructType, months: Iterable[int] | None = None) -> DataFrame:
        """A table, or some months of it, with the column ``month``; without rows if nothing is stored."""
        return self._parts(name, schema, self.versions(name), months)

    def _parts(self, name: str, schema: T.StructType, versions: dict[int, str], months: Iterable[int] | None) -> DataFrame:
        wanted = None if months is None else set(months)
        paths = [f"{self.path}/{name}/version={v}/month={m}" for m, v in sorted(versions.items()) if wanted is None or m in wanted]
        full = T.StructType([*[f for f in schema.fields if f.name != "month"], MONTH])
        if not paths:
            return self.spark.createDataFrame([], full)
        versioned = T.StructType([*full.fields, T.StructField("version", T.StringType())])
        return self.spark.read.schema(versioned).option("basePath", f"{self.path}/{name}").parquet(*paths).drop("version")

    def run(self) -> Run:
        return Run(self)


class Run:
    """What one run changes; nothing of it can be seen before ``commit``."""

    def __init__(self, store: Store):
        self.store = store
        self.version = uuid.uuid4().hex
        self.changed: dict[tuple[str, int], str | None] = {}

    def replace(self, name: str, rows: DataFrame, months: Sequence[int], sort_cols: Sequence[str]) -> None:
        """Replace the given months of a table by ``rows``, which have a ``month`` and are written in order.

        A month without rows is removed.
        """
        if not months:
            return
        path = f"{self.store.path}/{name}/version={self.version}"
        ordered = rows.repartitionByRange("month", *sort_cols).sortWithinPartitions("month", *sort_cols)
        ordered.write.partitionBy("month").parquet(path)
        written = self.store.spark.read.schema(T.StructType([MONTH])).parquet(path).distinct().collect()
        filled = {r["month"] for r in written}
        if not filled <= set(months):
            raise ValueError(f"rows of {name} outside the months to replace: {sorted(filled - set(months))}")
        self.changed |= {(name, m): self.version if m in filled else None for m in months}

    def read(self, name: str, schema: T.StructType, months: Iterable[int] | None = None) -> DataFrame:
        """A table as it will be once this run is committed."""
        own = {m: v for (changed, m), v in self.changed.items() if changed == name}
        versions = {m: v for m, v in (self.store.versions(name) | own).items() if v}
        return self.store._parts(name, schema, versions, months)

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Store what this run found, apart from the tables, and return it as stored."""
        path = f"{self.store.path}/reports/{name}/{self.version}"
        rows.write.parquet(path)
        return self.store.spark.read.schema(rows.schema).parquet(path)

    def replace_whole(self, name: str, rows: DataFrame, sort_cols: Sequence[str]) -> None:
        """Replace a table that isn't divided by month."""
        self.replace(name, rows.withColumn("month", F.lit(UNDIVIDED)), [UNDIVIDED], sort_cols)

    def note(self, name: str, value: str) -> None:
        """Keep a short text with the commit, such as how far an input was taken in."""
        self.changed[name, UNDIVIDED] = value

    def commit(self) -> bool:
        """Make the run visible; a run that changed nothing leaves no commit."""
        if not self.changed:
            return False
        number = self.store.commits() + 1
        rows = [(number, name, month, version) for (name, month), version in self.changed.items()]
        # a single file appears at once
        self.store.spark.createDataFrame(rows, _LOG).coalesce(1).write.mode("append").json(f"{self.store.path}/commits")
        self.changed = {}
        return True
